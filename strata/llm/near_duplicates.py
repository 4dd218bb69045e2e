"""Exact similarity join of documents by the Jaccard index of their word shingles.

All shingles have one global order, rare ones first.  Two sets that share
enough must share one of their first few shingles, so only sets that meet there
are compared.  Comparison is a prefix-tree join: the ordered sets that face one
set are visited in the order of a prefix tree, a set continues from the depth
where it leaves its predecessor, and a branch is left as soon as the shingles
that remain cannot bring the overlap to what is needed.

The result is groups, not pairs, so not every pair must be compared.  In each
meeting place two sets stand for the others at first.  Then all sets that still
meet one of another group are compared, which leaves no link between two
groups: block by block inside tasks by their counts, and only pairs that could
be similar by these as whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import wordhash
from strata.llm.components import components
from strata.llm.sketch import bit_set, may_hold
from strata.llm.staging import Staging, measured, settled
from strata.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Counters for word frequencies; words that share one only blur the order of shingles.
_CELLS = 1 << 22
#: Parts of the hash range in which each set's shingles are counted, to bound overlaps cheaply.
_PARTS = 128
#: Largest count kept per part, to fit a byte; what exceeds it is added to the bound as a whole.
_MOST = 127
#: Sets that face one other set in a single task.
_FACING = 256
#: Sets of one meeting place in a block; a task compares at most two blocks.
_BLOCK = 512
#: Rows of meeting places with the same first set that go to one task, and pairs it remembers to pass on only once.
_TOGETHER, _REMEMBERED = 50_000, 500_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CELLS, np.int64)
    for batch in batches:
        for _, data, offsets in wordhash.chunks(batch.column(0)):
            found = wordhash.words(data, offsets, lower=True)
            np.add.at(counts, (found.hashes % np.uint64(_CELLS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _word_ranks(documents: DataFrame) -> np.ndarray:
    """Binary logarithm of each counter over all documents."""
    counts = documents.select("text").mapInArrow(_count_words, "cell bigint, n bigint").groupBy("cell").agg(
        F.least(F.floor(F.log2(F.sum("n"))), F.lit(31)).cast("byte").alias("rank")).where("rank > 0").select(
        F.col("cell").cast("int"), "rank").toArrow()
    ranks = np.zeros(_CELLS, np.uint8)
    ranks[counts.column("cell").to_numpy()] = counts.column("rank").to_numpy()
    return ranks


def _shingle_sets(texts: pa.Array, ranks: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in global order: by the rank of the rarest word, then by hash."""
    for _, data, offsets in wordhash.chunks(texts):
        found = wordhash.words(data, offsets, lower=True)
        rank = ranks[(found.hashes % np.uint64(_CELLS)).astype(np.int64)]
        starts, shingles = wordhash.windows(found, width)
        rarest = np.minimum.reduce([rank[starts + k] for k in range(width)])
        codes = (rarest.astype(np.uint64) << np.uint64(58)) | (shingles.hashes >> np.uint64(6))
        short = wordhash.whole(found) >> np.uint64(6)
        for i, n in enumerate(np.diff(found.first)):
            if n >= width:
                yield np.unique(codes[shingles.first[i]:shingles.first[i + 1]])
            else:
                yield short[i:i + 1] if n else short[:0]


def _set_id(codes: np.ndarray) -> int:
    total = wordhash.mix(codes).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(codes))
    return int(wordhash.mix(total).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _prefixes(ranks: np.ndarray, width: int, percent: int):
    """Size, identity, first shingles and counts by hash range of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, heads, parts = [], [], [], []
            for codes in _shingle_sets(batch.column(1), ranks, width):
                sizes.append(len(codes))
                ids.append(_set_id(codes))
                heads.append(codes[:len(codes) - -(-percent * len(codes) // 100) + 1].copy())
                parts.append(np.minimum(_MOST, np.bincount((codes % np.uint64(_PARTS)).astype(np.int64),
                                                           minlength=_PARTS)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(heads),
                 _lists(parts).cast(pa.list_(pa.int8()))],
                ["doc_id", "size", "set_id", "head", "parts"])
    return run


def _likely_meetings(bits: np.ndarray):
    """(code, set_id, size) for those first shingles of each set that may be in ``bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = batch.column(2)
            codes = heads.flatten().to_numpy()
            kept = may_hold(bits, codes)
            owner = pa.array(np.repeat(np.arange(len(heads)), np.diff(heads.offsets.to_numpy()))[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[kept]), batch.column(0).take(owner), batch.column(1).take(owner)],
                ["code", "set_id", "size"])
    return run


def _wanted_sets(ranks: np.ndarray, width: int, bits: np.ndarray):
    """Whole sets whose identity may be in ``bits``, once per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for codes in _shingle_sets(batch.column(0), ranks, width):
                own = _set_id(codes)
                if own not in seen and may_hold(bits, np.array([own]))[0]:
                    seen.add(own)
                    ids.append(own)
                    sets.append(codes)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(sets)], ["set_id", "codes"])
    return run


def _tree_join(percent: int):
    """Rows come by facing set ``a``: first its own codes, then those of the sets ``b`` in prefix-tree order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facing = path = np.zeros(0, np.int64)
        shared = np.zeros(1, np.int64)  # overlap with ``facing`` at each depth of ``path`` that was visited
        for batch in batches:
            linked_a, linked_b = [], []
            lists = batch.column(2)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for i, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                codes = values[ends[i]:ends[i + 1]]
                if b is None:
                    facing, path, shared = codes.copy(), codes[:0], np.zeros(1, np.int64)
                    continue
                both = min(len(codes), len(shared) - 1)
                differ = np.flatnonzero(codes[:both] != path[:both])
                depth = int(differ[0]) if len(differ) else both
                shared = shared[:depth + 1]
                needed = -(-percent * (len(facing) + len(codes)) // (100 + percent))
                while shared[-1] + len(codes) - depth >= needed and depth < len(codes):
                    part = codes[depth:depth + 64]
                    at = np.searchsorted(facing, part)
                    hit = facing[np.minimum(at, len(facing) - 1)] == part
                    shared = np.concatenate([shared, shared[-1] + np.cumsum(hit)])
                    depth += len(part)
                    if shared[-1] + len(facing) - at[-1] < needed:
                        break
                path = codes.copy()
                if depth == len(codes) and shared[-1] >= needed:
                    linked_a.append(a)
                    linked_b.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(linked_a, pa.int64()), pa.array(linked_b, pa.int64())],
                                             ["a", "b"])
    return run


def _promising(pairs: DataFrame, owned: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets could be similar by their sizes and by their counts in each hash range."""
    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0), lambda n, x: n + x)

    known = owned.select("set_id", "size", "parts", F.col("size") - total(F.col("parts"))).dropDuplicates(["set_id"])
    for side in "ab":
        pairs = pairs.join(known.toDF(side, f"size_{side}", f"parts_{side}", f"excess_{side}"), side)
    most = total(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y))) + F.least("excess_a", "excess_b")
    like = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    enough = most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    return pairs.where(like & enough).select("a", "b")


def _cross_pairs(percent: int):
    """Rows come by meeting place and blocks: pairs of different groups whose sets could be similar by their counts."""
    def pairs(cells, groups, ids, sizes, parts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        excess = sizes - parts.sum(axis=1)
        ends = np.append(np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1, len(cells))
        for i, end in enumerate(np.repeat(ends, np.diff(ends, prepend=0))):
            rest = slice(i + 1, end)
            least, both = np.minimum(sizes[i], sizes[rest]), sizes[i] + sizes[rest]
            near = (groups[rest] != groups[i]) & (least * 100 >= (both - least) * percent)
            if near.any():
                most = np.minimum(parts[i], parts[rest][near]).sum(axis=1) + np.minimum(excess[i], excess[rest][near])
                other = ids[rest][near][most * (100 + percent) >= both[near] * percent]
                yield np.minimum(ids[i], other), np.maximum(ids[i], other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last task's rows, which may go on in the next batch
        seen: set[tuple[int, int]] = set()
        for batch in chain(batches, [None]):
            ready = waiting
            if batch is not None:
                if not batch.num_rows:
                    continue
                code, low, high, *columns = batch.columns
                rows = [np.stack([c.to_numpy() for c in (code, low, high)], axis=1),
                        *[c.to_numpy() for c in columns[:3]], columns[3].flatten().to_numpy().reshape(-1, _PARTS)]
                rows = rows if waiting is None else [np.concatenate(both) for both in zip(waiting, rows)]
                whole = int(np.argmax((rows[0] == rows[0][-1]).all(axis=1)))
                ready, waiting = [c[:whole] for c in rows], [c[whole:] for c in rows]
            found = pairs(*ready) if ready is not None and len(ready[0]) else ()
            new = {pair for a, b in found for pair in zip(a.tolist(), b.tolist())} - seen
            if len(seen) > _REMEMBERED:
                seen.clear()
            seen |= new
            yield pa.RecordBatch.from_arrays([pa.array([p[side] for p in new], pa.int64()) for side in (0, 1)], ["a", "b"])
    return run


def _pairs_across(apart: DataFrame, owned: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that meet at a shingle in different groups and could be similar.

    Near copies meet at many shingles.  Of all places where exactly the same sets
    meet (told by two 64-bit checksums and their number) one is enough, and
    places with the same first set go to the same tasks, which pass on a pair once.
    """
    known = owned.select("set_id", "parts").dropDuplicates(["set_id"])
    places = apart.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("sum_a"),
        F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("sum_b"), F.min("set_id").alias("first"))
    places = settled(places.groupBy("n", "sum_a", "sum_b").agg(F.min("code").alias("code"), F.min("first").alias("first")))
    shares = places.groupBy("first").agg(F.ceil(F.sum("n") / _TOGETHER).alias("shares"))
    crowds = places.join(shares, "first").select(
        "code", "first", F.pmod(F.xxhash64("code"), "shares").alias("share"), F.ceil(F.col("n") / _BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                      lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    rows = (apart.join(crowds, "code").withColumn("block", block).join(known, "set_id")
            .withColumn("other", F.explode(others))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    task = ["first", "share", "low", "high"]
    return (rows.repartition(*task).sortWithinPartitions(*task, "code")
            .select("code", "low", "high", "group", "set_id", "size", "parts")
            .mapInArrow(_cross_pairs(percent), "a bigint, b bigint").distinct())


def _linked(pairs: DataFrame, documents: DataFrame, ranks: np.ndarray, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; only the sets in ``pairs`` leave the scan of the documents."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = documents.select("text").mapInArrow(
        _wanted_sets(ranks, width, bit_set(ends, "set_id")), "set_id bigint, codes array<bigint>").dropDuplicates(
        ["set_id"])
    crowds = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _FACING).alias("tasks"))
    pairs = pairs.join(crowds, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").alias("task"))
    members = pairs.join(sets.withColumnRenamed("set_id", "b"), "b").select("a", "b", "codes", "task")
    facing = pairs.select("a", "task").distinct().join(sets.withColumnRenamed("set_id", "a"), "a").select(
        "a", F.lit(None).cast("bigint").alias("b"), "codes", "task")
    rows = members.unionByName(facing).repartition("a", "task").sortWithinPartitions(
        "a", "task", F.col("b").isNotNull(), "codes")
    return rows.select("a", "b", "codes").mapInArrow(_tree_join(percent), "a bigint, b bigint")


def duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents connected by similar shingle sets.

    Two documents are similar if their sets' Jaccard index is at least
    ``percent`` / 100.  ``component_id`` is the smallest doc_id in the group.  A-Z count as a-z,
    and ASCII white space separates words.  A text of fewer than ``width``
    words is one shingle; one without words has none and is alone.  A document
    with a NULL id can belong to a group but not name it; repeated rows give
    the same result each.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    ranks = _word_ranks(documents)
    with Staging(spark, "near-duplicates") as stage:
        firsts = stage.table(documents.mapInArrow(
            _prefixes(ranks, width, percent), "doc_id bigint, size bigint, set_id bigint, head array<bigint>, "
            "parts array<tinyint>"), "sets")
        heads = firsts.where("size > 0").select("set_id", "size", "head")
        # Most first shingles occur once; only the others can bring two sets together.
        repeated = heads.select(F.explode("head").alias("code")).groupBy("code").count().where("count > 1")
        shared = stage.table(heads.mapInArrow(_likely_meetings(bit_set(repeated, "code")),
                                              "code bigint, set_id bigint, size bigint").distinct(), "shared")
        owned = stage.table(firsts.drop("head"), "counts")
        stage.discard("sets")
        # Exclusive or with the shingle's own bits picks other representatives in each meeting place.
        mixed = F.col("set_id").bitwiseXOR(F.col("code"))
        meetings = shared.groupBy("code").agg(F.min(mixed).alias("_least"), F.max(mixed).alias("_most")).where(
            "_least < _most")
        met = stage.table(shared.join(meetings, "code").select(
            "code", "set_id", "size", F.array(
                F.col("_least").bitwiseXOR(F.col("code")), F.col("_most").bitwiseXOR(F.col("code"))).alias("hosts")),
            "meetings")
        stage.discard("shared")
        faced = met.select(F.explode("hosts").alias("a"), F.col("set_id").alias("b")).where("a != b").distinct()
        pairs = stage.table(_promising(faced, owned, percent), "pairs")
        links = stage.table(_linked(pairs, documents, ranks, width, percent), "links")
        groups = components(links, "a", "b")

        placed = met.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "code", "set_id", "size", F.coalesce("component", "set_id").alias("group"))
        mixed_codes = placed.groupBy("code").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where(
            "_a < _b").select("code")
        apart = stage.table(placed.join(mixed_codes, "code"), "apart")
        tried = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        more = stage.table(_pairs_across(apart, owned, percent).join(tried, ["a", "b"], "left_anti"), "more-pairs")
        late = stage.table(_linked(more, documents, ranks, width, percent), "more-links")
        if not late.isEmpty():
            groups = components(links.unionByName(late), "a", "b")

        members = owned.select("doc_id", "size", "set_id").join(
            groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "group", F.coalesce("component", "set_id"))
        names = members.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("name"))
        return settled(members.join(names, "group", "left").select(
            "doc_id", F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least 80 % of their five-word shingles."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


def one_per_group(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, unchanged.

    Rows with a NULL id are kept.  Of rows equal in id and text one is kept.
    """
    spare = measured(duplicate_groups(documents).where("doc_id != component_id").select("doc_id").distinct())
    return documents.join(spare, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*documents.columns)
