"""Phrases that a corpus uses far more often together than apart.

Phrases of two to four words are counted level by level: a longer phrase can
only be frequent if both its parts of one word less are.  Inside a task words
are numbered by falling frequency, so the pairs of common words fall into few
small tiles of the table (left word, right word).  Full tiles are counted by
direct address, all others by sorting their codes.  Pairs that may be frequent
are then numbered by frequency themselves and take the place of the left word
on the next level.  Tasks pass on counts per phrase, never single occurrences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import Staging, settled
from strata.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
#: A phrase is left out if a longer one holds it this often, in percent of its count.
COVERED_PERCENT = 80
SCORE_UNITS = 2_000_000
TOP = 2000
#: Documents without a language count as this one.
NO_LANGUAGE = "und"

#: Side of a tile; a tile is counted by direct address once it holds a pair for every 8 cells.
TILE = 1024
#: Words that a task numbers before it passes on its counts and starts afresh.
WORDS_AT_ONCE = 2_000_000
#: Phrases whose text a task holds at once.
PHRASES_AT_ONCE = 100_000
#: Bytes of text that are split into words at once; a longer text is still handled whole.
CHUNK_BYTES = 1 << 21
#: Most frequent phrases, whose counts every task gets.
COMMON = 50_000
#: Groups that share the work of ranking one language.
RANKING_PARTS = 64

_BREAK = b"."
#: A-Z in lower case; all signs that end a piece of text become one of them.
_FOLDED = bytes(ord(_BREAK) if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def phrase_hash(phrase: str | Column) -> Column:
    """Unsigned 32-bit checksum by which tasks recognise phrases that may be frequent."""
    return F.crc32(F.encode(phrase, "UTF-8"))


def may_be_frequent(counts: DataFrame) -> np.ndarray | None:
    """Bits of the checksums of all phrases in ``counts``: a phrase without its bit is surely not among them.

    There are at least 32 bits for every phrase, and at most 128 MB in all; beyond that more infrequent phrases
    are counted in vain.
    """
    size = counts.count()
    bits = min(30, max(16, (32 * size).bit_length()))
    bit = F.shiftright(F.col("hash"), 32 - bits)
    marked = (counts.select(phrase_hash("phrase").alias("hash")).select(bit.alias("bit"))
              .groupBy(F.shiftright("bit", 6).alias("at"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit").bitwiseAND(F.lit(63)).cast("int")))
                   .alias("word")).toArrow())
    found = np.zeros(1 << (bits - 6), np.int64)
    found[marked.column("at").to_numpy()] = marked.column("word").to_numpy()
    return found


def _holds(bits: np.ndarray, phrases: list[bytes]) -> np.ndarray:
    at = np.fromiter(map(zlib.crc32, phrases), np.int64, len(phrases)) >> (32 - (len(bits) * 64 - 1).bit_length())
    return (bits[at >> 6] >> (at & 63)) & 1 == 1


def count_pairs(left: np.ndarray, right: np.ndarray, n_right: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, counts) of the different pairs, where a code is left * n_right + right, in rising order.

    Ids must start at 0 with the most frequent, so that common pairs share tiles.
    """
    across = n_right // TILE + 1
    tile = (left // TILE) * across + right // TILE
    first_tiles = np.bincount(tile[tile < across * 4])  # beyond the commonest left words no tile fills up
    codes, counts, sparse = [], [], np.ones(len(left), bool)
    for full in np.flatnonzero(first_tiles > TILE * TILE // 8).tolist():
        inside = tile == full
        sparse &= ~inside
        cells = np.bincount((left[inside] % TILE) * TILE + right[inside] % TILE)
        seen = np.flatnonzero(cells)
        codes.append((full // across * TILE + seen // TILE) * n_right + full % across * TILE + seen % TILE)
        counts.append(cells[seen])
    rest, n = np.unique(left[sparse] * n_right + right[sparse], return_counts=True)
    codes, counts = np.concatenate([rest, *codes]), np.concatenate([n, *counts])
    order = np.argsort(codes, kind="stable")
    return codes[order], counts[order]


def _ranked(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number ids by falling frequency: (new id of each old one, old id of each new one)."""
    old = np.argsort(-np.bincount(ids, minlength=size), kind="stable")
    new = np.empty(size, np.int64)
    new[old] = np.arange(size)
    return new, old


def _phrases_of(ids: np.ndarray, words: list[bytes], length: int,
                frequent: list[np.ndarray]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Phrases of ``length`` words among ``ids`` and their counts, some at a time.

    ``ids`` numbers the words of many pieces of text, 0 standing for a break
    between pieces.  ``frequent[k - 1]`` holds the bits of frequent phrases of k words.
    """
    new, old = _ranked(ids, len(words))
    ids, words = new[ids], [words[i] for i in old.tolist()]
    stop = int(new[0])
    if length == 1:
        counts = np.bincount(ids, minlength=len(words))
        counts[stop] = 0
        seen = np.flatnonzero(counts)
        yield [words[i] for i in seen.tolist()], counts[seen]
        return
    usable = _holds(frequent[0], words)
    usable[stop] = False
    # ``left[i]`` is the phrase that ends at word i, or -1 where none that may be frequent does.
    left, names = np.where(usable[ids], ids, -1), words
    for size in range(2, length + 1):
        # Both the part without the last word and the part without the first must be frequent.
        ends = np.flatnonzero((left[:-1] >= 0) & (left[1:] >= 0)) + 1
        codes, counts = count_pairs(left[ends - 1], ids[ends], len(words))
        kept, kept_names = np.zeros(len(codes), bool), {}
        for at in range(0, len(codes), PHRASES_AT_ONCE):
            some = codes[at:at + PHRASES_AT_ONCE]
            phrases = [names[a] + b" " + words[b]
                       for a, b in zip((some // len(words)).tolist(), (some % len(words)).tolist())]
            if size == length:
                yield phrases, counts[at:at + PHRASES_AT_ONCE]
                continue
            kept[at:at + len(some)] = held = _holds(frequent[size - 1], phrases)
            kept_names.update((at + i, phrases[i]) for i in np.flatnonzero(held).tolist())
        if size < length:
            which = np.searchsorted(codes, left[ends - 1] * len(words) + ids[ends])
            ends, which = ends[kept[which]], which[kept[which]]
            new, old = _ranked(which, len(codes))
            names = [kept_names[i] for i in old[:len(np.unique(which))].tolist()]
            left = np.full(len(ids), -1)
            left[ends] = new[which]


def phrase_counts(documents: DataFrame, length: int, frequent: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, n) for phrases of ``length`` words whose parts may all be frequent; every one for single words.

    Texts are cut into pieces at line ends and at any of ``.,;:!?``, and pieces
    into words at spaces and tabs.  A-Z count as a-z.  A phrase lies within one
    piece; overlapping occurrences all count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, defaultdict] = {}
        found: dict[str, list[np.ndarray]] = {}

        def results() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                for phrases, counts in _phrases_of(np.concatenate(parts), list(numbers[lang]), length, frequent):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(counts, pa.int64())], ["lang", "phrase", "n"])
            numbers.clear()
            found.clear()

        waiting: dict[str, list[bytes]] = defaultdict(list)
        held = size = 0

        def number() -> int:
            total = 0
            for lang, texts in waiting.items():
                words = _BREAK.join(texts).translate(_FOLDED).replace(_BREAK, b" . ").split()
                if lang not in numbers:
                    known = numbers[lang] = defaultdict()
                    known.default_factory = known.__len__
                    known[_BREAK]
                    found[lang] = []
                ids = np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words))
                found[lang] += [ids, np.zeros(1, np.int32)]
                total += len(words)
            waiting.clear()
            return total

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if text.is_valid:
                    waiting[lang].append(text.as_buffer().to_pybytes())
                    held += len(waiting[lang][-1])
                if held > CHUNK_BYTES:
                    size, held = size + number(), 0
                if size > WORDS_AT_ONCE:
                    yield from results()
                    size = 0
        number()
        yield from results()

    lang = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    # A task passes on each phrase about once, so counts are added up only after the shuffle.
    return (documents.select(lang, "text").mapInArrow(count, "lang string, phrase string, n bigint")
            .repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def _with_count(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each (lang, part) row its count ``n``; all parts are in ``counts``.

    A part that very many phrases share is itself very frequent.  The counts of
    the ``COMMON`` most frequent phrases go to every task, and only rarer parts
    are shuffled, so no part gathers its rows in one task.
    """
    counts = counts.withColumnRenamed("phrase", "part")
    common = F.broadcast(settled(counts.orderBy(F.desc("n"), "lang", "part").limit(COMMON)))
    rare = parts.join(common, ["lang", "part"], "left_anti")
    return parts.join(common, ["lang", "part"]).unionByName(rare.join(counts, ["lang", "part"]))


def _exactly(column: str | Column) -> Column:
    """Whole numbers beyond 64 bits."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def _sub_phrase(first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(documents: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Returns lang, rank, phrase, a, l, r, n and score.  ``a`` counts the phrase,
    ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language; the score is 2 * a / (l + r) in millionths, so 1,000,000 means that
    neither part ever occurs without the other.  Phrases that a longer one holds
    at least 80 times in 100 are left out.  A NULL text has no words, a NULL
    language counts as ``und``, and repeated documents count each time.
    """
    with Staging(documents.sparkSession, "phrases") as staging:
        words = staging.table(phrase_counts(documents, 1, []), "words")
        totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
        levels, frequent = [words.where(F.col("n") >= min_count)], []
        for length in range(2, LONGEST + 1):
            frequent.append(may_be_frequent(levels[-1]))
            found = phrase_counts(documents, length, frequent).where(F.col("n") >= min_count)
            levels.append(staging.table(found, f"phrases-{length}"))
        counts = levels[0]
        phrases = None
        for level in levels[1:]:
            counts = counts.unionByName(level)
            phrases = level if phrases is None else phrases.unionByName(level)
        return settled(_ranking(phrases, counts, totals, top))


def _ranking(phrases: DataFrame, counts: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    split = phrases.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
    cuts = split.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    sides = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), _sub_phrase(1, F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("left"), _sub_phrase(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("part"))
    )).alias("side")).select("lang", "phrase", "a", "cut", "side.left", "side.part")
    both = _with_count(sides, counts).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
    score = F.call_function("div", _exactly("a") * SCORE_UNITS, _exactly("l") + _exactly("r")).cast("bigint")
    weakest = both.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda first: F.array_join(F.slice("words", first, length), " "))))
    covering = (split.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = weakest.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exactly("longer") * 100 < _exactly("a") * COVERED_PERCENT))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    best = (kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(part))
            .where(F.col("rank") <= top))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest phrases of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
