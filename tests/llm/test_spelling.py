"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from tessera.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _forms(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_forms_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = {"".join(rng.choice("aabeénstÿt") for _ in range(rng.randint(5, 8))): rng.randint(3, 4000) for _ in range(900)}
    words |= {"colour": 100, "color": 900, "colours": 40, "x" * 300: 5, "x" * 299: 10, "x" * 301: 2500}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for block, branches in ((spelling.BLOCK, spelling.BRANCHES), (50, 7)):
        monkeypatch.setattr(spelling, "BLOCK", block)
        monkeypatch.setattr(spelling, "BRANCHES", branches)
        found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(table).collect()}
        assert found == _forms(words)
    assert spelling.spelling_forms(table.where("n < 0")).count() == 0


def test_words_are_counted_over_whole_texts(documents):
    rng = random.Random(4)
    pool = ["Hello", "WÖRLD", "Étés×x", "letters", "tiny", "don't", "snake_case", "ćwierk"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randint(0, 400))) for _ in range(80)] + [None, "", "a" * 200_000]
    expected: Counter = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{k}:{run}".encode())
            expected[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    found = {r["word"]: r["n"] for r in spelling.word_counts(documents(texts), spelling.without_marked_letter).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
