"""Byte-pair encoding and token alignment against the tokenizer libraries, one text at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import alignment, byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up for the test: apostrophes, runs of white space, marks of special tokens, letters of many widths.
ODD_TEXTS = [None, "", " ", "'", "'re", "we're they'll 'tis 'S don''t", "a\n\n b \t　c  ", "<|endoftext|> </s> <unk>",
             "▁ mark", "naïve café 漢字 \U0001F600 ẍ", "\x00 a\x00b", "12½3 4a5", "word",
             "word", "two  spaces", "x" * 5000, "long words " * 20_000, "\r\n\x85\xa0end", "' s", "a 'b", "ﬁne Ａ"]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def random_texts(n: int, seed: int) -> list[str]:
    parts = ["'", "s", "t", "r", "e", "ve", "ll", "d", "1", "½", " ", " ", "\n", "\t", "　", ".", "!", "é",
             "漢", "\U0001F600", "\x00", "the", " and"]
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(12))) for _ in range(n)]


def corpus(spark, texts):
    rows = [(i, t, "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, n_a int").repartition(3)


def test_byte_pairs_equal_the_library(spark):
    import tiktoken

    path = os.path.join(folder(), "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.merger(path).ranks, special_tokens={})
    texts = ODD_TEXTS + random_texts(3000, 1)
    got = {r["doc_id"]: r for r in byte_pairs.token_digests(corpus(spark, texts), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want = (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(got[i]) == want, text
    tokens = byte_pairs.encoded(corpus(spark, ODD_TEXTS), path)
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_pairs.decoded(tokens, path).collect()} == {
        i: text or "" for i, text in enumerate(ODD_TEXTS)}


def test_every_character_is_cut_as_by_the_library():
    import tiktoken

    path = os.path.join(folder(), "byte_bpe_50k.tiktoken")
    ids_of = byte_pairs.merger(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ids_of.ranks, special_tokens={})
    texts = [f"a{chr(c)}a 1{chr(c)}1 -{chr(c)}- " for c in [*range(0xD800), *range(0xE000, 0x20000, 3)]]
    for text, pieces in zip(texts, byte_pairs.stretches(texts)):
        assert np.frombuffer(b"".join(map(ids_of.__getitem__, pieces)), "<u4").tolist() == library.encode_ordinary(text)


def plain_alignment(texts: list[str | None]) -> dict[int, tuple]:
    """Token by token, with the libraries' own encoders."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder(), "piece_bpe_32k.model"))
    letters = byte_pairs._byte_of_letter()

    def second_bytes(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = {}, Counter()
    for doc, text in enumerate(texts):
        found[doc] = None
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [second_bytes(i) for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            continue
        groups, links, x, y, size_a, size_b = [([], [])], [], 0, 0, 0, 0
        while x < len(a) or y < len(b):
            if size_a <= size_b:
                groups[-1][0].append(a[x])
                size_a += len(a_bytes[x])
                x += 1
            else:
                groups[-1][1].append(b[y])
                size_b += len(b_bytes[y])
                y += 1
            if size_a == size_b and groups[-1][1]:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append(([], []))
        counts.update(links)
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups[:-1])
        found[doc] = (len(a), len(b), len(groups) - 1, links, hashlib.sha256(written.encode()).hexdigest())
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {doc: (doc, 0, 0, 0, 0, 0, 0, "") if not f else
            (doc, *f[:3], len(f[3]), sum(counts[p] == highest[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[4])
            for doc, f in found.items()}


def test_alignment_equals_the_plain_version(spark):
    texts = ODD_TEXTS + random_texts(1500, 2)
    paths = [os.path.join(folder(), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r["doc_id"]: tuple(r) for r in alignment.alignment_digests(corpus(spark, texts), *paths).collect()}
    assert got == plain_alignment(texts)
    assert sum(r[1] > 0 for r in got.values()) > 1000


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_tokenise(spark, texts):
    documents = corpus(spark, texts)
    paths = [os.path.join(folder(), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert [r["n_tokens"] for r in byte_pairs.token_digests(documents, paths[0]).collect()] == [0] * len(texts)
    assert [r["n_links"] for r in alignment.alignment_digests(documents, *paths).collect()] == [0] * len(texts)
