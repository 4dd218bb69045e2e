"""The whole pipeline over a small corpus with one document of each kind that a stage acts on."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from strata.llm import packing

# The password and the toxic words are made up for this test.
SECRET = "password=hunter22"


def good(rng, n=60):
    return " ".join(f"{rng.choice('bcdfg')}o{rng.randrange(3000)}" for _ in range(n))


def rejected(rng):
    return " ".join(rng.choice(["nastyword", "vileword", "hatefulword"]) for _ in range(60))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: good(rng) if i % 3 else rejected(rng) for i in range(300)}
    item = good(rng, 30)
    plain = good(rng, 200)
    texts |= {1001: plain, 1002: plain, 1003: plain + " end", 1004: good(rng) + " " + item + " " + good(rng),
              1005: good(rng) + " " + SECRET + " " + good(rng), 1006: rejected(rng), 1007: good(rng, 4000)}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(300)],
                         "doc_id long, quality int, toxic int")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts


def test_each_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    fine = {i for i in texts if i < 300 and i % 3}
    assert set(kept["quality"]) == fine | {1001, 1002, 1003, 1004, 1005, 1007}
    assert set(kept["near_duplicates"]) == fine | {1001, 1004, 1005, 1007}
    assert set(kept["benchmark_leaks"]) == fine | {1001, 1005, 1007}
    changed = {i for i, t in kept["secrets"].items() if t != texts[i]}
    assert set(kept["secrets"]) == set(kept["benchmark_leaks"]) and changed == {1005}
    assert kept["secrets"][1005] == texts[1005].replace(SECRET, "[secret]")


def test_every_token_of_the_kept_documents_is_packed_once(spark, corpus):
    folder, texts = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    tokenizer = packing.WordEncoder(packing.default_tokenizer()).tokenizer
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    assert {r["doc_id"] for r in rows} == {i for i in texts if i < 300 and i % 3} | {1001, 1005, 1007}
    for doc_id in {r["doc_id"] for r in rows}:
        text = texts[doc_id].replace(SECRET, "[secret]")
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        own = [r for (d, _), r in sorted(pieces.items()) if d == doc_id]
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) == r["ids_crc32"]
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048
