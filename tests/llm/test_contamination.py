"""Benchmark passages in documents, with as many replaced words as a leak may have."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from strata.llm import contamination


def invented(rng, n):
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def found(spark, texts, items):
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    return {r["doc_id"] for r in contamination.leaks(documents, benchmark).collect()}


@pytest.mark.parametrize("length, start, run", [(12, 0, 12), (13, 0, 13), (15, 1, 13), (40, 20, 13)])
def test_any_two_replaced_words_leave_a_leak_recognisable(spark, length, start, run):
    rng = random.Random(length)
    item = invented(rng, length)
    texts = [invented(rng, 9) + ["new" if k in gone else w for k, w in enumerate(item[start:start + run])]
             + invented(rng, 9) for gone in combinations(range(run), 2)]
    spared = [invented(rng, 9) + ["new" if k in (1, 5, 9) else w for k, w in enumerate(item[start:start + run])]
              + invented(rng, 9)]
    assert found(spark, texts + spared, [item]) == set(range(len(texts)))


def test_every_sixth_word_replaced(spark):
    item = invented(random.Random(1), 60)
    assert found(spark, [["new" if k % 6 == 5 else w for k, w in enumerate(item)]], [item]) == {0}


def test_a_phrase_that_an_item_repeats_does_not_hide_the_passage(spark):
    rng = random.Random(2)
    passages = [invented(rng, 11) for _ in range(5)]
    parts = [p[at:at + 10] for p in passages for at in (0, 1) for _ in range(6)] + passages
    rng.shuffle(parts)
    item = [w for part in parts for w in part + invented(rng, 5)]
    assert found(spark, [invented(rng, 9) + p + invented(rng, 9) for p in passages], [item]) == set(range(5))


def test_short_items_are_found_whole_and_unchanged(spark):
    rng = random.Random(3)
    items = [invented(rng, n) for n in (1, 3, 4, 5, 8, 11)]
    whole = [list(item) for item in items]
    inside = [invented(rng, 20) + item + invented(rng, n) for n, item in enumerate(items)]
    changed = [[*item[:-1], "new"] for item in items]
    texts = whole + inside + changed
    assert found(spark, texts, items) == {0, 1, 2, 3, 4, 5, 9, 10, 11}
    assert found(spark, texts, [[]]) == found(spark, [[]], items) == set()


def test_large_benchmarks_are_looked_up_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BROADCAST_SEEDS", 60)
    rng = random.Random(4)
    items = [invented(rng, n) for n in (6, 15, 15, 30)]
    assert found(spark, [invented(rng, 7) + item for item in items] + [invented(rng, 50)], items) == {0, 1, 2, 3}
