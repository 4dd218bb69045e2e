"""Packing tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are
at most as many lengths as tokens in a sequence.  So Spark counts the pieces by
length, a branch-and-bound search over those counts plans how to fill the
sequences, and Spark places every piece by its number among the pieces of its
length.  The plan has the same bounded size for any number of documents.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import settled, unused_name
from strata.operators.keys import dense_keys
from strata.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 0
#: Word encodings a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Steps the search may take for one filling, and for the whole plan.
FILLING_STEPS, PLAN_STEPS = 400, 20_000


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, encoding each distinct word once.

    A byte-level tokenizer never merges across a space that starts a word, so
    the ids of a text are those of its words, each with the space before it.
    Texts where spaces do not merely separate words are encoded whole.  New words
    are encoded as one text and told apart by the bytes that each token stands for.
    """

    _other_spaces = re.compile(r" (?=\s|$)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of each token; a byte-level vocabulary writes every byte as one character.
        self.token_sizes = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        self.token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.after_space: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it."""
        if not words:
            return []
        joined = " " + " ".join(words)
        if not any(s in joined for s in self.special):
            ids = self._encode([joined])[0]
            token_ends = np.cumsum(self.token_sizes[np.frombuffer(ids, "<u4")])
            word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
            last = np.searchsorted(token_ends, word_ends)
            # A tokenizer that changes the text first, or joins words, needs them one by one.
            if token_ends[-1] == word_ends[-1] and (token_ends[last] == word_ends).all():
                stops = (4 * (last + 1)).tolist()
                return [ids[a:b] for a, b in zip([0, *stops], stops)]
        return self._encode([" " + w for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.after_space) > REMEMBERED_WORDS:
            self.after_space.clear()
        split = [None if self._other_spaces.search(t) or any(s in t for s in self.special) else t.split(" ")
                 for t in texts]
        new = list(set().union(*[s[1:] for s in split if s]).difference(self.after_space))
        self.after_space.update(zip(new, self._encode_words(new)))
        heads = iter(self._encode([t if s is None else s[0] for t, s in zip(texts, split)]))
        return [next(heads) + (b"" if s is None else b"".join(map(self.after_space.__getitem__, s[1:])))
                for s in split]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with its words for all tasks of a Python worker."""
    return WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, tokens): every document's token ids, cut only where it exceeds ``longest``.

    A document is its text's ids and a closing id 0; a NULL text is an empty
    one.  Of a longer document the first piece takes the remainder and all
    others have ``longest`` ids.  ``tokens`` holds the ids as little-endian
    unsigned 32-bit integers.  ``tokenizer`` is the path of a byte-level
    tokenizer file that every executor can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    stops = range((total - 1) % longest + 1, total + 1, longest)
                    for piece, stop in enumerate(stops):
                        start = 0 if not piece else stop - longest
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "tokens"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, tokens binary")


def _fillings(room: int, sizes: list[int], counts: dict[int, int], keep: int) -> list[tuple[int, dict[int, int]]]:
    """Up to ``keep`` undominated ways to fill ``room`` as (waste, {length: pieces}), least waste first.

    Sizes are taken largest first and as often as they fit, so the first way
    found is the best fit; it serves as the bound that other ways must beat.  A
    way is dominated if one of its pieces could give way to a larger one that
    still fits.  Each level of the search settles one size, so it is never
    deeper than the number of different sizes that fit together.
    """
    found: list[tuple[int, tuple[tuple[int, int], ...]]] = []
    steps = FILLING_STEPS

    def visit(left: int, below: int, chosen: tuple[tuple[int, int], ...]) -> None:
        nonlocal steps
        extended = bool(chosen) and chosen[-1][0] <= left and chosen[-1][1] < counts[chosen[-1][0]]
        for i in range(min(bisect_right(sizes, left), below) - 1, -1, -1):
            size = sizes[i]
            for n in range(min(counts[size], left // size), 0, -1):
                extended = True
                steps -= 1
                visit(left - n * size, i, (*chosen, (size, n)))
                if steps <= 0 or len(found) and found[0][0] == 0:
                    return
        if not extended:
            taken = dict(chosen)
            for size in taken:
                larger = sizes[bisect_right(sizes, size + left) - 1]
                if larger > size and taken.get(larger, 0) < counts[larger]:
                    return
            found.append((left, chosen))
            found.sort()
            del found[keep:]

    visit(room, len(sizes), ())
    return [(lost, dict(chosen)) for lost, chosen in found] or [(room, {})]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences of ``capacity`` tokens with ``counts[length]`` pieces of each length, using few sequences.

    Returns (number of sequences, {length: pieces in each}) groups.  Bin
    completion: around the largest piece left, try the undominated fillings by
    waste, and give up a branch once its waste shows that it cannot beat the
    best plan so far.  The first branch takes the best filling throughout, so a
    full plan exists from the start; the search ends when a plan reaches the
    lower bound or after ``PLAN_STEPS`` steps.
    """
    total = sum(size * n for size, n in counts.items())
    bound = -(-total // capacity)
    best: list[tuple[int, dict[int, int]]] = []
    best_used = None
    # (groups so far, sequences used, waste, pieces left)
    stack = [((), 0, 0, {s: n for s, n in counts.items() if n})]
    steps = 0
    while stack and (best_used is None or steps < PLAN_STEPS and best_used > bound):
        chain, used, waste, left = stack.pop()
        if best_used is not None and total + waste > (best_used - 1) * capacity:
            continue
        while left:
            steps += 1
            sizes = sorted(left)
            largest = sizes[-1]
            left[largest] -= 1
            options = _fillings(capacity - largest, sizes, left, 2 if len(sizes) < 64 else 1)
            left[largest] += 1
            states = []
            for lost, chosen in options:
                group = {largest: 1} | chosen
                group[largest] = chosen.get(largest, 0) + 1
                times = min(left[size] // n for size, n in group.items())
                rest = {s: n - times * group.get(s, 0) for s, n in left.items()}
                states.append(((chain, times, group), used + times, waste + times * lost,
                               {s: n for s, n in rest.items() if n}))
            stack.extend(reversed(states[1:]))
            chain, used, waste, left = states[0]
            if best_used is not None and total + waste > (best_used - 1) * capacity:
                break
        else:
            best_used, best = used, []
            while chain:
                chain, times, group = chain
                best.append((times, group))
    return best


def packed(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 .. ``capacity``.

    The offsets of a sequence's pieces are gapless from 0.  ``order`` names
    columns that put pieces of equal length in a fixed order, so that a rerun
    gives the same sequences.  All columns are sorted and stored once: pass
    digests rather than tokens where the tokens are not needed.  Existing
    columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    place, slot = unused_name(pieces, "_place"), unused_name(pieces, "_slot")
    placed = dense_keys(pieces, [F.col("length"), *map(F.col, order)], place)
    counts = {r["length"]: r["n"] for r in placed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    next_place, at = {}, 1
    for size in sorted(counts):
        next_place[size], at = at, at + counts[size]
    slots, sequence = [], 0
    for times, group in plan_sequences(counts, capacity):
        offset = 0
        for size, n in group.items():
            slots.append((size, next_place[size], next_place[size] + times * n, times, sequence, offset))
            next_place[size] += times * n
            offset += n * size
        sequence += times
    plan = spark.createDataFrame(slots, "length long, first long, stop long, times long, sequence long, offset long")
    plan = plan.select("length", F.struct("first", "stop", "times", "sequence", "offset").alias(slot))
    found, at = F.col(slot), F.col(place)
    rank = at - found["first"]
    return (placed.join(F.broadcast(plan), "length").where((at >= found["first"]) & (at < found["stop"]))
            .withColumn("sequence_id", found["sequence"] + F.pmod(rank, found["times"]))
            .withColumn("offset", found["offset"] + F.call_function("div", rank, found["times"]) * F.col("length"))
            .drop(place, slot))


def packed_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its tokens.

    The pieces are stored without their tokens first: sorting them reads them twice.
    """
    pieces = settled(token_pieces(documents, tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
    return packed(pieces, ["doc_id", "piece", "ids_crc32"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), default_tokenizer())
