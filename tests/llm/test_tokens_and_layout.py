"""Token counts, packing, sharding, benchmark search and chat formatting."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from llm_texts import prose
from pyspark.sql import functions as F

from tessera.llm import chat_format, decontamination, packing, sharding, token_counts
from tessera.llm.tokenization import WordEncoder, piece_processor, vocabulary, vocabulary_path

PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


def test_chunked_counts_equal_whole_text_counts(spark, documents):
    rng = random.Random(2)
    texts = [None, "", "short", prose(1, 900), "a" * 3000, "漢字かな" * 400, " " * 1500]
    texts += ["".join(rng.choice("ab é漢\n<s>") for _ in range(1200)) for _ in range(6)]
    texts += [prose(3, 900)[:size] for size in (199, 200, 201, 219, 220, 221, 400, 401, 420, 421)]
    model = vocabulary(spark, vocabulary_path(PIECES))
    whole = piece_processor(model.value)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents(texts), model, 200, 20).collect()}
    assert found == {k: (len((t or "").encode()), len(whole.encode(t or ""))) for k, t in enumerate(texts)}


def test_word_lookup_equals_whole_text_encoding():
    with open(vocabulary_path(WORDS), "rb") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(4)
    letters = " \n\t'.,!<|>aAbsStTéÉß²½µ漢Σ́ İ\x1c019-_"
    texts = ["<|endoftext|> a", "It's WE'LL", ""] + ["".join(rng.choice(letters) for _ in range(30)) for _ in range(3000)]
    assert [encoder.encode(t) for t in texts] == [encoder._encode(t) for t in texts]


def test_a_word_is_encoded_once_whatever_its_capitals_and_punctuation():
    with open(vocabulary_path(WORDS), "rb") as file:
        encoder = WordEncoder(file.read())
    text = "City city, (CITY) Été été."
    assert encoder.encode(text) == encoder._encode(text)
    assert set(encoder) == {"city", "été", ",", "(", ")", "."}


def test_packing_is_gapless_and_tight(spark, documents):
    texts = [None, "", prose(1, 3000)] + [prose(k, 20 + 13 * k % 400) for k in range(80)]
    placed = packing.pack_documents(documents(texts), vocabulary(spark, vocabulary_path(WORDS)), packing.Capacity(tokens=512, attention=512.0**2))
    rows = placed.collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    bins: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in bins.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1]]
        assert sum(p[1] for p in parts) <= 512
    assert len(bins) <= sum(r["length"] for r in rows) / 512 + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = packing.Capacity(tokens=100, documents=3, attention=6000.0**1 * 1.7, weights=(1, 1, 1), rule=rule)
    sequence, _ = packing.best_fit(lengths, capacity)
    for number in np.unique(sequence):
        own = lengths[sequence == number]
        assert own.sum() <= 100 and len(own) <= 3 and (own.astype(float) ** 2).sum() <= 10200 + 1e-6
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), capacity)


def test_sequences_hold_the_ids_of_their_pieces(spark, documents):
    pieces = packing.token_pieces(documents(["one two", "three"]), vocabulary(spark, vocabulary_path(WORDS)), 64)
    joined = packing.sequences(pieces, packing.pack(pieces, packing.Capacity(64, 8, 64.0**2))).collect()
    assert len(joined) == 1 and len(joined[0]["ids"]) == 4 * 5


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id").union(spark.sql("SELECT CAST(NULL AS bigint)"))
    weights = [1.0, 1.0, 2.0, 0.0]
    dealt = rows.select("doc_id", sharding.shard_of("doc_id", weights).alias("shard"), sharding.shard_of("doc_id", [*weights, 1.0]).alias("grown"))
    found = sharding.number_within_shards(dealt).toPandas()
    moved = found[found["shard"] != found["grown"]]
    assert (moved["grown"] == 4).all() and 600 < len(moved) < 1000
    counts = found["shard"].value_counts()
    assert 3 not in counts and 1800 < counts[2] < 2200
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))


def test_slots_over_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 100)
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("shard"))
    found = sharding.number_within_shards(rows).toPandas()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))


@pytest.mark.parametrize("pattern_bytes", [1 << 20, 60])
def test_benchmark_search_equals_brute_force(spark, documents, pattern_bytes):
    rng = random.Random(5)
    line = lambda size: " ".join(rng.choice("abc") for _ in range(size))
    items = [(k, line(size)) for k, size in enumerate([13, 14, 20, 12, 5, 1])] + [(9, ""), (10, None), (None, "b b c a a"), (2, "other words")]
    texts = [line(rng.randint(0, 60)).replace("a ", "A, ") for _ in range(60)] + [None, "", line(20_000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.with_benchmark_hits(documents(texts), benchmark, pattern_bytes).collect():
        words, hit, found = decontamination.words_of(texts[row["doc_id"]]), set(), set()
        for item, text in items:
            own = decontamination.words_of(text)
            size = min(13, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.update([] if item is None else [str(item)])
        own = row["hits"]
        assert (own["n_words"], own["n_hit"], own["items"]) == (len(words), len(hit), sorted(found))


def test_only_contaminated_documents_go(spark, documents):
    item = prose(1, 30)
    docs = documents([item, prose(2, 50), None, "", prose(3, 2000) + " " + item])
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.schema == docs.schema and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4]


def test_chat_round_trip_for_every_layout(spark):
    # Invented chat turns with markers and escapes inside the texts.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<||x <| <", "", "é\n|", "a<"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "odd\nrole|")]
    records = {
        1: ({"messages": [{"role": r, "content": t} for r, t in turns]}, turns),
        2: ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": texts[0]}]}, [("user", "q"), ("assistant", texts[0])]),
        3: ({"prompt": texts[0], "completion": None}, [("user", texts[0]), ("assistant", "")]),
        4: ({"instruction": "i", "input": "", "output": "o"}, [("user", "i"), ("assistant", "o")]),
        5: ({"output": "o", "instruction": "i", "input": "x"}, [("user", "i\n\nx"), ("assistant", "o")]),
        6: ({"unknown": 1}, None),
    }
    rows = [(k, json.dumps(record), "old") for k, (record, _) in records.items()] + [(7, None, None), (8, "{broken", None)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "id long, record string, formatted string"))
    found = chats.select(
        "id", "formatted", chat_format.turns_of(F.col("formatted")).alias("turns"), chat_format.text_under_loss(F.col("formatted"), F.col("loss")).alias("learnt")
    ).collect()
    for row in found:
        expected = records.get(row["id"], (None, None))[1]
        assert (None if row["turns"] is None else [tuple(t) for t in row["turns"]]) == expected
        if expected:
            assert row["learnt"] == "".join(text for role, text in expected if role == "assistant")
