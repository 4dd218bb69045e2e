"""Where two tokenizers agree on a corpus, and which tokens of one stand for which of the other.

Both tokenise the same bytes.  Wherever a token of each ends at the same byte,
the text is cut; between two cuts lies a group of tokens that cover the same
bytes.  The last tokens of a group end together and are linked.

Most groups are one token of each with equal bytes.  An array over the first
vocabulary names each token's equal in the second, so those groups are counted
in one vector as long as the vocabulary.  Only other links are counted as pairs.
One token of a linked pair always ends with the other's bytes, so there are
never more different pairs than bytes in both vocabularies, however many
documents there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_pairs
from strata.llm.staging import Staging, settled
from strata.sources.tables import read_table

#: The first id of a pair is kept above this bit of its code, the second below.
_SECOND_BITS = 32
#: The mark that piece vocabularies write for a space.
_SPACE_MARK = "▁"


class Pieces:
    """A sentence-piece vocabulary with the bytes of its tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        written = {i: self.model.id_to_piece(i) for i in range(self.model.vocab_size())}
        self.tokens = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE_MARK, " ").encode()
                       for i, p in written.items()}
        self.bytes = byte_pairs.TokenBytes(self.tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=2)
def equal_tokens(first: str, second: str) -> np.ndarray:
    """For each id of the first vocabulary the id with the same bytes in the second, or -1.

    Where the second has both a written piece and a lone byte for them, the piece is meant.
    """
    other = pieces(second)
    by_bytes = {token: i for i, token in sorted(other.tokens.items(), key=lambda t: not other.model.is_byte(t[0]))}
    ranks = byte_pairs.merger(first).ranks
    equal = np.full(max(ranks.values()) + 1, -1, np.int64)
    for token, i in ranks.items():
        equal[i] = by_bytes.get(token, -1)
    return equal


@lru_cache(maxsize=2)
def _written(size_first: int, size_second: int) -> list[bytes]:
    """Each id with the sign behind it: first ids before ',' and '|', then second ids before ',' and ';'."""
    return [b"%d%c" % (i, sign) for size, signs in ((size_first, b",|"), (size_second, b",;"))
            for i in range(size) for sign in signs]


class Aligned(NamedTuple):
    """Links of one text as ids of both vocabularies, and its groups as ``a1,a2|b1;a3|b2,b3``."""
    first: np.ndarray
    second: np.ndarray
    groups: bytes


def align(first: np.ndarray, first_ends: np.ndarray, second: np.ndarray, second_ends: np.ndarray,
          written: list[bytes], size_first: int) -> Aligned:
    """Cut two tokenisations of the same bytes wherever tokens of both end."""
    place = np.searchsorted(second_ends, first_ends)
    cut = second_ends[place] == first_ends
    last_first, last_second = np.flatnonzero(cut), place[cut]
    # In writing, a group's first ids follow the second ids of all groups before it.
    group_first = np.cumsum(cut) - cut
    ends_group = np.zeros(len(second), bool)
    ends_group[last_second] = True
    group_second = np.cumsum(ends_group) - ends_group
    order = np.empty(len(first) + len(second), np.int64)
    order[np.arange(len(first)) + np.append(0, last_second + 1)[group_first]] = 2 * first + cut
    order[np.arange(len(second)) + last_first[group_second] + 1] = 2 * (size_first + second) + ends_group
    return Aligned(first[cut], second[last_second], b"".join(map(written.__getitem__, order.tolist()))[:-1])


def aligned(documents: DataFrame, first: str, second: str) -> DataFrame:
    """(doc_id, n_first, n_second, n_groups, groups, equal, unequal): both tokenisations of each text, aligned.

    ``groups`` writes the ids of every group as ``a1,a2|b1;a3|b2,b3``.  Links
    between tokens with equal bytes are in ``equal`` as ids of the first
    vocabulary, other links in ``unequal`` as first id * 2 ** 32 + second id,
    both as little-endian integers of 32 and 64 bits.  A text is tokenised
    with a space in front, which the second tokenizer adds itself.  NULL and
    empty texts, and texts that the second tokenizer changes, have no tokens.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, known, other = byte_pairs.merger(first), byte_pairs.token_bytes(first), pieces(second)
        equal_to = equal_tokens(first, second)
        written = _written(len(equal_to), len(other.tokens))
        nothing = (0, 0, 0, b"", b"", b"")
        for batch in batches:
            at = 0
            for texts in byte_pairs.text_chunks(batch.column(1)):
                rows = []
                split = byte_pairs.stretches([" " + t for t in texts])
                for text, parts, b in zip(texts, split, other.encode(texts)):
                    if not text:
                        rows.append(nothing)
                        continue
                    a = np.frombuffer(b"".join(map(ids_of.__getitem__, parts)), "<u4").astype(np.int64)
                    a_ends, b_ends = known.ends(a), other.bytes.ends(b)
                    data = b" " + text.encode()
                    if known.text(a, a_ends) != data or other.bytes.text(b, b_ends) != data:
                        rows.append(nothing)
                        continue
                    links = align(a, a_ends, b, b_ends, written, len(equal_to))
                    same = equal_to[links.first] == links.second
                    codes = (links.first[~same] << _SECOND_BITS) + links.second[~same]
                    rows.append((len(a), len(b), len(links.first), links.groups,
                                 links.first[same].astype("<u4").tobytes(), codes.astype("<i8").tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns],
                                                 ["doc_id", "n_first", "n_second", "n_groups", "groups", "equal",
                                                  "unequal"])
                at += len(texts)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        work, "doc_id bigint, n_first bigint, n_second bigint, n_groups bigint, groups binary, equal binary, "
              "unequal binary")


def link_counts(links: DataFrame, first: str, second: str) -> DataFrame:
    """(first_id, second_id, n): how many links of the corpus join two ids.

    ``links`` holds the columns ``equal`` and ``unequal`` of :func:`aligned`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal_to = equal_tokens(first, second)
        vector = np.zeros(len(equal_to), np.int64)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            same = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            vector += np.bincount(same, minlength=len(vector))
            found, n = np.unique(np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i8"), return_counts=True)
            pairs, where = np.unique(np.append(pairs, found), return_inverse=True)
            counts = np.bincount(where, np.append(counts, n), len(pairs)).astype(np.int64)
        seen = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, pairs >> _SECOND_BITS)),
             pa.array(np.append(equal_to[seen], pairs & ((1 << _SECOND_BITS) - 1))),
             pa.array(np.append(vector[seen], counts))], ["first_id", "second_id", "n"])

    return (links.select("equal", "unequal").mapInArrow(count, "first_id bigint, second_id bigint, n bigint")
            .groupBy("first_id", "second_id").agg(F.sum("n").alias("n")))


def scored(links: DataFrame, first: str, second: str) -> DataFrame:
    """Add to each document how typical its links are of the whole corpus.

    ``n_links`` counts the links, ``n_best`` those that no other first id
    surpasses for the same second id, and ``count_sum`` adds up how often the
    corpus holds each link.  The counts sent to every task are at most as many
    as there are bytes in both vocabularies.
    """
    table = link_counts(links, first, second).toArrow()
    a, b, n = (table.column(c).to_numpy() for c in ("first_id", "second_id", "n"))
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, n)
    codes = (a << _SECOND_BITS) + b
    order = np.argsort(codes)
    codes, n, best = codes[order], n[order], (n == highest[b])[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal_to = equal_tokens(first, second)
        for batch in batches:
            rows = []
            for same, other in zip(batch.column("equal").to_pylist(), batch.column("unequal").to_pylist()):
                ids = np.frombuffer(same, "<u4").astype(np.int64)
                at = np.searchsorted(codes, np.append((ids << _SECOND_BITS) + equal_to[ids], np.frombuffer(other, "<i8")))
                rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
            kept = batch.drop_columns(["equal", "unequal"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns],
                                             [*kept.schema.names, "n_links", "n_best", "count_sum"])

    kept = links.drop("equal", "unequal", "n_links", "n_best", "count_sum")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return links.select(*kept.columns, "equal", "unequal").mapInArrow(
        score, f"{fields}, n_links bigint, n_best bigint, count_sum bigint")


def alignment_digests(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Per document its tokens, groups and links, a digest of its groups, and how typical its links are."""
    found = aligned(documents, first, second).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups",
        F.when(F.col("n_first") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "equal", "unequal")
    with Staging(documents.sparkSession, "token-links") as staging:
        return settled(scored(staging.table(found, "links"), first, second)).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align byte-level tokens of all documents with their sentence pieces."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
