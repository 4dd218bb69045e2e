"""Benchmark passages that leaked into documents, found with spaced seeds.

A spaced seed hashes some of the words under a mask and ignores the others, so
a passage still matches when a word at an ignored place was replaced.  Hashes of
all benchmark positions are joined with those of all document positions; around
each hit the aligned words are compared.  Short benchmark items have to occur word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import measured
from strata.sources.tables import read_table

#: Word places that count (1) under each mask.  Together they catch any two replaced words in 12.
MASKS = ("1111011001", "1111010101", "1011001111", "1001111011", "1010111101")
SPAN = len(MASKS[0])
#: Shorter benchmark items must occur whole and unchanged ...
LEAST_WORDS = 12
#: ... and still shorter ones must be all that a document says, as a few words in a row prove nothing.
PHRASE = 5
#: A leak is a run of this many aligned words (or the whole passage, if shorter) ...
OVERLAP = 13
#: ... of which this share is equal.
AGREEMENT = 0.8
#: Benchmark seeds (8 bytes each) sent to every task at once; larger benchmarks are looked up in blocks of this size.
BROADCAST_SEEDS = 4_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _seeds() -> Column:
    """Hashes of the words at place ``_at`` of ``_words``: one for each mask, NULL where fewer than ``SPAN`` follow."""
    return F.array(*[F.when(F.col("_at") + SPAN <= F.size("_words"), F.xxhash64(
        F.lit(i), *[F.get("_words", F.col("_at") + k) for k, c in enumerate(mask) if c == "1"]))
        for i, mask in enumerate(MASKS)])


def _phrase() -> Column:
    """Hash of the ``PHRASE`` words at place ``_at`` of ``_words``, or of all words of a shorter text."""
    return F.xxhash64(F.lit(len(MASKS)), *[F.get("_words", F.col("_at") + k) for k in range(PHRASE)])


def _benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """One row per seed of a benchmark item, with the words to compare around it and how many of them must be equal."""
    passages = benchmark.select("item_id", _words(F.col("text")).alias("_words")).withColumn("_size", F.size("_words"))
    back = F.least(F.col("_at"), F.lit(OVERLAP - SPAN))
    long = (passages.where(F.col("_size") >= LEAST_WORDS)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("_size") - SPAN)).alias("_at"))
            .select("*", F.explode(_seeds()).alias("_seed"))
            .select("item_id", "_seed", F.col("_at").alias("_place"), back.alias("_back"), F.lit(SPAN).alias("_span"),
                    F.slice("_words", F.col("_at") - back + 1, back + OVERLAP).alias("_near"),
                    F.ceil(F.least(F.col("_size"), F.lit(OVERLAP)) * AGREEMENT).cast("int").alias("_needed")))
    short = (passages.where((F.col("_size") > 0) & (F.col("_size") < LEAST_WORDS)).withColumn("_at", F.lit(0))
             .select("item_id", _phrase().alias("_seed"), F.col("_at").alias("_place"), F.lit(0).alias("_back"),
                     F.col("_size").alias("_span"), F.col("_words").alias("_near"), F.col("_size").alias("_needed")))
    return long.unionByName(short)


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words) for every benchmark item that a document holds in part or whole.

    ``first_word`` and ``n_words`` tell where the matching seeds lie among the
    document's words (letters and digits only, case ignored).  Items of fewer
    than ``LEAST_WORDS`` words are found only whole and unchanged, and those of
    fewer than ``PHRASE`` words only where they are a document's whole text.
    NULL and empty texts match nothing.  Repeated rows count once.
    """
    items = _benchmark_seeds(benchmark)
    # explode_outer keeps the word list from being computed a second time for a filter on its size.
    last = F.greatest(F.size("_words") - PHRASE, F.lit(0))
    places = (documents.select("doc_id", _words(F.col("text")).alias("_words"))
              .select("*", F.explode_outer(F.when(F.size("_words") > 0, F.sequence(F.lit(0), last))).alias("_at"))
              .select("*", F.explode_outer(F.array_append(_seeds(), _phrase())).alias("_seed"))
              .where("_at IS NOT NULL"))
    # Most places end at the look-up of their seed.  Only the few words around a hit go on, never a whole text.
    start = F.greatest(F.col("_at") - (OVERLAP - SPAN), F.lit(0))
    around = F.slice("_words", start + 1, F.lit(2 * OVERLAP - SPAN)).alias("_around")
    blocks = max(1, -(-items.count() // BROADCAST_SEEDS))
    found = None
    for block in range(blocks):
        part = items.select("_seed").distinct().where(F.pmod("_seed", F.lit(blocks)) == block)
        hits = places.join(F.broadcast(part), "_seed", "left_semi").select(
            "doc_id", "_at", "_seed", start.alias("_start"), around)
        found = hits if found is None else found.unionByName(hits)
    # An item can repeat a phrase, so each of its places that a hit aligns with is compared.
    hits = found.join(items, "_seed").groupBy("doc_id", "item_id", "_at", "_place", "_back", "_span").agg(
        *[F.first(c).alias(c) for c in ("_near", "_start", "_around", "_needed")])
    # Place of the item's first compared word among those around the hit; below zero where the text starts inside it.
    shift = F.col("_at") - F.col("_back") - F.col("_start")
    equal = F.transform("_near", lambda w, k: F.coalesce(F.get("_around", k + shift) == w, F.lit(False)))
    agree = F.exists(F.sequence(F.lit(1), F.col("_back") + 1), lambda s: F.size(
        F.filter(F.slice("_equal", s, F.lit(OVERLAP)), lambda e: e)) >= F.col("_needed"))
    return hits.withColumn("_equal", equal).where(agree).groupBy("doc_id", "item_id").agg(
        F.min("_at").cast("bigint").alias("first_word"),
        (F.max(F.col("_at") + F.col("_span")) - F.min("_at")).cast("bigint").alias("n_words"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, over all documents and all items."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged; rows with a NULL id are kept."""
    leaky = measured(leaks(documents, benchmark).select("doc_id").distinct())
    return documents.join(leaky, "doc_id", "left_anti").select(*documents.columns)
