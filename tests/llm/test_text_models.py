"""Language and quality models on held-out texts, and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from llm_texts import prose
from pyspark.sql import functions as F

from tessera.llm import language_id, quality, simhash

LETTERS = {"aa": "abcde fgh", "bb": "mnopq rst", "cc": "éèü xyzi"}


def _text(lang: str, rng: random.Random, size: int = 200) -> str:
    return "".join(rng.choice(LETTERS[lang]) for _ in range(size))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(_text(lang, rng), lang) for _ in range(120) for lang in LETTERS]
    rows += [(None, "aa"), ("", "bb"), ("123", "cc"), (_text("aa", rng), None)]
    network = language_id.fit_language_network(spark.createDataFrame(rows, "text string, lang string"))
    held = [(k, _text(lang, rng, 5 + 40 * k), lang, 0.5) for k, lang in enumerate(list(LETTERS) * 8)]
    held += [(90, None, None, None), (91, "", None, None), (92, "12 !?", None, None), (93, _text("aa", rng, 100_000), "aa", None)]
    docs = spark.createDataFrame(held, "doc_id long, text string, lang string, score double")
    found = language_id.identify(docs, network)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    for row in found.collect():
        assert row["lang_pred"] == (row["lang"] or "und")
        assert 0 <= row["score"] <= 1


def test_every_language_is_learnt_when_windows_are_few(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_WINDOWS", 120)
    rng = random.Random(2)
    rows = [(_text(lang, rng), lang) for k, lang in enumerate(LETTERS) for _ in range(60 * 4**k)]
    network = language_id.fit_language_network(spark.createDataFrame(rows, "text string, lang string"))
    assert network.languages == sorted(LETTERS)
    texts = [_text(lang, rng) for lang in LETTERS]
    assert language_id.predict_array(network, pa.array(texts))[0] == list(LETTERS)


def test_without_labels_nothing_is_predicted(spark):
    network = language_id.fit_language_network(spark.createDataFrame([], "text string, lang string"))
    assert language_id.predict_array(network, pa.array(["abc"])) == (["und"], [0.0])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id.ByteNetwork.fresh(["a", "b", "c"])
    for name in ("embedding", "kernel", "bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows, labels = rng.integers(1, 256, (5, 40)), rng.integers(0, 3, 5)
    loss = lambda: -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
    for values, gradient in zip(network.parameters(), network.gradients(windows, labels)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values[place] += 1e-6
        above = loss()
        values[place] -= 2e-6
        below = loss()
        values[place] += 1e-6
        assert np.isclose((above - below) / 2e-6, gradient[place], rtol=1e-3)


def test_quality_separates_held_out_texts(spark):
    good = [(prose(k, 80) + ".", 1) for k in range(150)]
    bad = [(" | ".join(["BUY!!", "###", str(k)] * 20), 0) for k in range(150)]
    rows = spark.createDataFrame(good + bad + [(None, None), ("", None)], "text string, label int")
    scored = rows.select(quality.text_statistics("text").alias("statistics"), "label")
    even = F.monotonically_increasing_id() % 2 == 0
    model = quality.fit_quality(scored.where(even))
    found = scored.select("label", quality.quality_score(model, "statistics").alias("score")).collect()
    assert all((r["score"] > 0.5) == bool(r["label"]) for r in found if r["label"] is not None)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_quality_without_labels_is_undecided(spark):
    model = quality.fit_quality(spark.createDataFrame([], "statistics array<double>, label int"))
    assert model.score(quality.statistics_array(pa.array(["text", None]))).tolist() == [0.5, 0.5]


def test_isotonic_pools_violators():
    scores, rates = quality.isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.0, 2, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert rates.tolist() == [0, 3 / 8, 1] and np.allclose(scores, [0.1, 0.25, 0.4])


def test_search_finds_every_fingerprint_within_the_radius(spark):
    rng = random.Random(3)
    base = rng.getrandbits(simhash.BITS)
    values = [base] * 2 + [base ^ sum(1 << b for b in rng.sample(range(simhash.BITS), k % 6)) for k in range(60)]
    values += [rng.getrandbits(simhash.BITS) for _ in range(40)]
    rows = [(k, f"{v:032x}") for k, v in enumerate(values)] + [(900, None)]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    found = {(r["query_id"], r["doc_id"]): r["bits"] for r in simhash.within_radius(prints.where("doc_id < 10"), prints, 3).collect()}
    brute = {(a, b): (x ^ y).bit_count() for a, x in enumerate(values[:10]) for b, y in enumerate(values) if a != b}
    assert found == {pair: bits for pair, bits in brute.items() if bits <= 3}


def test_fingerprints_of_equal_near_and_empty_texts(documents):
    text = prose(1, 300)
    docs = documents([text, text, text.replace(" ", ", ", 3), prose(2, 300), None, "", "word"])
    found = [r[0] for r in docs.orderBy("doc_id").select(simhash.fingerprint("text")).collect()]
    assert found[0] == found[1] == found[2] and found[4] == found[5] == "0" * 32 != found[6]
    assert (int(found[0], 16) ^ int(found[3], 16)).bit_count() > 30
