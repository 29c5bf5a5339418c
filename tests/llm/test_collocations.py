"""Phrase counts and scores, held against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from tessera.llm import collocations
from tessera.llm.words import hash_words


def _expected(rows: list[tuple[str | None, str | None]], fewest: int, top: int) -> set[tuple]:
    found = set()
    for lang in {lang or "und" for _, lang in rows}:
        counts: Counter = Counter()
        for text, own in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(words[k : k + size]) for size in range(1, 6) for k in range(len(words) - size + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= fewest}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[k : k + len(p)] == p for k in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, k + 1, p.decode(), -a, left, right, n, -score) for k, (score, a, p, left, right) in enumerate(sorted(kept)[:top])}
    return found


def test_collocations_equal_a_direct_count(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "York", "Été", "été", "a b", "x\x00y", "'s", "(", "city"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 120))), rng.choice(["en", "en", "fr", None])) for _ in range(120)]
    rows += [("in the new York city hall " * 9, "en")] * 3 + [(None, "en"), ("", None), (None, None), ("lonely", "xx")]
    docs = spark.createDataFrame([(k, t, lang, 1.0, "f") for k, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, n double, word string")
    for fewest, top in ((12, 2000), (3, 7)):
        found = {tuple(r) for r in collocations.collocations(docs, fewest, top).collect()}
        assert found == _expected(rows, fewest, top)
    assert collocations.collocations(docs.where("doc_id < 0")).count() == 0


def test_only_phrases_that_may_be_frequent_get_into_stripes(spark):
    rng = random.Random(6)
    # Made-up texts: 40 frequent words in random order, so that most of their pairs are rare, and one phrase that is frequent in English only.
    rows = [(" ".join(f"w{rng.randrange(40)}" for _ in range(50)) + ". new york city", "en") for _ in range(30)] + [("new york city", "fr")] * 3
    texts = spark.createDataFrame(rows, "text string, lang string")
    words = hash_words(pa.array(["new york city", *(f"w{k}" for k in range(40))]), collocations.LETTERS).hashes
    known = collocations._bitmap(spark.createDataFrame([(int(c),) for c in words.view("int64")], "code long"))
    likely = collocations._likely(texts, 2, known, 30)
    stripes = texts.mapInArrow(collocations._stripes(2, known, likely), "lang string, prefix array<long>, next array<long>, n array<long>")
    new, york, city = words[:3].view("int64").tolist()
    assert {(r["lang"], tuple(r["prefix"]), tuple(r["next"])) for r in stripes.collect()} == {("en", (new,), (york,)), ("en", (york,), (city,))}


def test_stripes_of_a_prefix_are_added_up_over_tasks():
    parts = [("en", [1, 2], [3, 4], [5, 6]), ("fr", [1, 2], [3], [1]), ("en", [1, 2], [-4, 3], [7, 8]), ("en", [1, 3], [3], [9])]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "prefix", "next", "n"), part))]) for part in parts]
    (merged,) = collocations._merged(3)(iter(batches))
    found = {(r["lang"], *r["prefix"]): dict(zip(r["next"], r["n"])) for r in merged.to_pylist()}
    assert merged.num_rows == 3
    assert found == {("en", 1, 2): {3: 13, 4: 6, -4: 7}, ("fr", 1, 2): {3: 1}, ("en", 1, 3): {3: 9}}
