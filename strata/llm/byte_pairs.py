"""Byte-level BPE: texts to token ids and back.

Word boundaries follow from one pass of a small automaton over the characters
of many texts at once.  Every character stands for a function from the
automaton's state before it to the state after it.  There are only a few
different functions, and joining two of them gives one of the same few, so the
states of a whole array of characters come from a prefix scan of table lookups,
with no loop over characters.  The stretches between boundaries are merged pair
by pair, once per distinct stretch.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Distinct stretches whose ids a Python worker remembers, and the longest it keeps.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 64
#: Characters handled at once; a longer text is still handled whole.
CHUNK_CHARACTERS = 1 << 20

# What a character is to the automaton.
_LETTER, _NUMBER, _OTHER, _GLUE, _WHITE, _LONE_WHITE, _SHORT_ENDING, _LONG_ENDING, _STOP = range(9)
# What the token that a character belongs to is after it.
_DONE, _LETTERS, _NUMBERS, _OTHERS, _GLUED, _WHITES, _ONE_MORE, _TWO_MORE = range(8)

#: Contractions that are tokens of their own after an apostrophe.
_SHORT_ENDINGS, _LONG_ENDINGS = "stmd", ("re", "ve", "ll")
#: Rank of two neighbours that form no token.
_NEVER = 1 << 62


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character begins a token."""
    if symbol == _LETTER:
        if state in (_ONE_MORE, _TWO_MORE):
            return (_DONE if state == _ONE_MORE else _ONE_MORE), False
        return _LETTERS, state not in (_LETTERS, _GLUED)
    if symbol == _NUMBER:
        return _NUMBERS, state not in (_NUMBERS, _GLUED)
    if symbol in (_OTHER, _SHORT_ENDING, _LONG_ENDING):
        if symbol == _OTHER or state in (_OTHERS, _GLUED):
            return _OTHERS, state not in (_OTHERS, _GLUED)
        return (_ONE_MORE if symbol == _SHORT_ENDING else _TWO_MORE), True
    if symbol == _WHITE:
        return _WHITES, state != _WHITES
    return (_GLUED if symbol == _GLUE else _DONE), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function of each symbol, join of two functions, state after a function from the start, begins).

    Functions are numbered as they are found by joining known ones.
    """
    states, symbols = range(8), range(9)
    numbers: dict[tuple[int, ...], int] = {}
    for symbol in symbols:
        numbers.setdefault(tuple(_step(s, symbol)[0] for s in states), len(numbers))
    of_symbol = [numbers[tuple(_step(s, symbol)[0] for s in states)] for symbol in symbols]
    joins: dict[tuple[int, int], int] = {}
    known = 0
    while known < len(numbers):
        known, functions = len(numbers), list(numbers)
        for first in functions:
            for second in functions:
                joined = tuple(second[s] for s in first)
                joins[numbers[first], numbers[second]] = numbers.setdefault(joined, len(numbers))
    join = np.zeros((known, known), np.uint8)
    for (first, second), joined in joins.items():
        join[first, second] = joined
    begins = np.array([[_step(s, symbol)[1] for symbol in symbols] for s in states])
    return np.array(of_symbol, np.uint8), join, np.array([f[_DONE] for f in numbers], np.uint8), begins


def _scan(functions: np.ndarray, join: np.ndarray) -> np.ndarray:
    """Join of all functions up to and including each place."""
    if len(functions) < 2:
        return functions
    halves = _scan(join[functions[:-1:2], functions[1::2]], join)
    out = np.empty_like(functions)
    out[0], out[1::2] = functions[0], halves
    out[2::2] = join[halves[:(len(functions) - 1) // 2], functions[2::2]]
    return out


@cache
def _classes() -> np.ndarray:
    """``_LETTER``, ``_NUMBER``, ``_WHITE`` or ``_OTHER`` for every code point, by the tokenizer library's own tables."""
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = np.full(0x110000, _OTHER, np.uint8)
    for kind, name in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_WHITE, r"\s")):
        only = tiktoken.Encoding(name, pat_str=name, special_tokens={}, mergeable_ranks={bytes([b]): b for b in range(256)})
        members = bytes(only.encode_ordinary(everything)).decode()
        found[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return found


def _symbols(points: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """What each code point is to the automaton; ``stops`` are the places that end a text."""
    kinds = _classes()[points]
    kinds[stops] = _STOP
    after = np.append(kinds[1:], np.uint8(_STOP))
    white, joins = kinds == _WHITE, (after != _WHITE) & (after != _STOP)
    symbols = kinds
    symbols[white & joins] = _LONE_WHITE
    symbols[white & joins & (points == ord(" "))] = _GLUE
    marks = np.flatnonzero((points == ord("'")) & (after == _LETTER))
    # A text ends in a stop, so two places after a mark with a letter behind it always exist.
    one, two = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
    symbols[marks[np.isin(one, [ord(c) for c in _SHORT_ENDINGS])]] = _SHORT_ENDING
    for a, b in _LONG_ENDINGS:
        symbols[marks[(one == ord(a)) & (two == ord(b)) & (symbols[np.minimum(marks + 2, len(points) - 1)] != _STOP)]] = \
            _LONG_ENDING
    return symbols


def stretches(texts: list[str]) -> Iterator[list[bytes]]:
    """The pieces of each text that are merged on their own, in UTF-8."""
    if not texts:
        return
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    stops = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = _symbols(points, stops)
    of_symbol, join, from_start, begins = _automaton()
    states = from_start[_scan(of_symbol[symbols], join)]
    starts = np.flatnonzero(begins[np.append(np.uint8(_DONE), states[:-1]), symbols])
    widths = 1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000)
    places = np.append(0, np.cumsum(widths, dtype=np.int64))[starts].tolist()
    data = joined.encode()
    # A stop begins a token of its own, and so does whatever follows it.
    pieces = [data[a:b] for a, b in zip(places, [*places[1:], len(data)])]
    begin = 0
    for end in np.searchsorted(starts, stops).tolist():
        yield pieces[begin:end]
        begin = end + 1


class PairMerger(dict):
    """Ids of a stretch of bytes, as little-endian unsigned 32-bit integers; each distinct stretch is merged once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(self._merge(piece), "<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost first, until no two neighbours form a token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONGEST_REMEMBERED:
            return self._merge_long(piece)
        cuts = list(range(len(piece) + 1))
        joined = [ranks.get(piece[i:i + 2], _NEVER) for i in cuts[:-2]]
        while joined:
            lowest = min(joined)
            if lowest == _NEVER:
                break
            at = joined.index(lowest)
            del joined[at], cuts[at + 1]
            if at < len(joined):
                joined[at] = ranks.get(piece[cuts[at]:cuts[at + 2]], _NEVER)
            if at:
                joined[at - 1] = ranks.get(piece[cuts[at - 1]:cuts[at + 1]], _NEVER)
        return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for long pieces: neighbours wait in a heap, so the time grows little faster than the length."""
        ranks, size = self.ranks, len(piece)
        after = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is joined to the one before
        before = list(range(-1, size))  # where the part that ends here starts
        waiting: list[tuple[int, int, int]] = []

        def offer(start: int, end: int) -> None:
            rank = ranks.get(piece[start:end])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, end))

        for start in range(size - 1):
            offer(start, start + 2)
        while waiting:
            _, start, end = heapq.heappop(waiting)
            middle = after[start]
            if not middle or middle >= end or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, 0, start
            if end < size:
                offer(start, after[end])
            if start:
                offer(before[start], end)
        parts, start = [], 0
        while start < size:
            parts.append(ranks[piece[start:after[start]]])
            start = after[start]
        return parts


def _byte_of_letter() -> dict[str, int]:
    """Byte for each of the 256 printable letters in which JSON vocabularies write bytes.

    Printable characters of Latin-1 stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    """The vocabulary in a ``.tiktoken`` rank file or a byte-level ``.json`` tokenizer file; ids are ranks.

    Kept for the life of the Python worker, together with the stretches it has merged.
    """
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_of_letter()
        special = {t["content"] for t in content["added_tokens"]}
        return PairMerger({bytes(map(letters.__getitem__, token)): i
                           for token, i in content["model"]["vocab"].items() if token not in special})
    with open(path, "rb") as file:
        return PairMerger({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Cut a string array into lists of about ``CHUNK_CHARACTERS``; NULL becomes the empty text."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1]) + 1
        if size >= CHUNK_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


class TokenBytes:
    """The bytes of every token of a vocabulary in one array, to look up many ids at once."""

    def __init__(self, tokens: dict[int, bytes]):
        sizes = np.zeros(max(tokens, default=-1) + 1, np.int64)
        for token_id, token in tokens.items():
            sizes[token_id] = len(token)
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text that the ids stand for."""
        return np.cumsum(self.sizes[ids])

    def text(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The text that the ids stand for, each token put where it was found."""
        sizes = self.sizes[ids]
        if not len(ids):
            return b""
        return self.data[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    return TokenBytes({i: token for token, i in merger(path).ranks.items()})


Batches = Iterator[pa.RecordBatch]


def _encode(batches: Batches, vocabulary: str) -> Batches:
    ids_of, known = merger(vocabulary), token_bytes(vocabulary)
    for batch in batches:
        at = 0
        for texts in text_chunks(batch.column(1)):
            tokens = [b"".join(map(ids_of.__getitem__, pieces)) for pieces in stretches(texts)]
            ends = [known.ends(np.frombuffer(t, "<u4")).astype("<u8").tobytes() for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), pa.array(tokens, pa.binary()), pa.array(ends, pa.binary())],
                ["doc_id", "tokens", "ends"])
            at += len(texts)


def _decode(batches: Batches, vocabulary: str) -> Batches:
    known = token_bytes(vocabulary)
    for batch in batches:
        texts = [known.text(np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u8").astype(np.int64))
                 for ids, ends in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())],
                                         ["doc_id", "tokens", "decoded"])


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, tokens, ends): every whole text as token ids, and the byte after each token.

    Both columns hold little-endian unsigned integers, of 32 bits for ids and
    64 for offsets.  Marks of special tokens inside a text are ordinary text.  A
    NULL or empty text has no tokens.  ``vocabulary`` is the path of a rank file
    or byte-level tokenizer file that every executor can read; other columns
    than doc_id and text are not looked at.
    """
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _encode(batches, vocabulary), "doc_id bigint, tokens binary, ends binary")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, tokens, decoded) from the result of :func:`encoded`: the UTF-8 bytes that the ids stand for."""
    return tokens.select("doc_id", "tokens", "ends").mapInArrow(
        lambda batches: _decode(batches, vocabulary), "doc_id bigint, tokens binary, decoded binary")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text they decode to.

    The two digests tell whether two corpora are tokenised alike, and whether
    decoding gives back the text.  One Python worker does both steps.
    """
    both = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _decode(_encode(batches, vocabulary), vocabulary),
        "doc_id bigint, tokens binary, decoded binary")
    return both.select(
        "doc_id", F.call_function("div", F.octet_length("tokens"), F.lit(4)).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return token_digests(read_table(spark, tables_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
