"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase int"


def plain(rows, top, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at:at + size])] += 1
    found = []
    for lang, of in counts.items():
        frequent = {p: n for p, n in of.items() if n >= min_count and len(p) > 1}
        covered = set()
        for longer, n in frequent.items():
            for size in range(2, len(longer)):
                for at in range(len(longer) - size + 1):
                    part = longer[at:at + size]
                    if 100 * n >= 80 * of[part]:
                        covered.add(part)
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k, of[p[:k]], of[p[k:]])
                                     for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def mined(spark, rows, **settings):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in phrases.collocations(documents, **settings).collect())


def test_equal_to_a_plain_count(spark):
    pick = random.Random(5)
    common = ["the", "The", "of", "new", "york", "city", "in", "ÉTÉ", "\x00", "a\x1fb", "été", "\x85", "' '"]
    rows = []
    for i in range(400):
        words = [pick.choice(common) if pick.random() < .8 else f"w{pick.randrange(900)}" for _ in range(pick.randrange(60))]
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " ! "]) for w in words)
        rows.append((i, text, pick.choice(["en", "en", "fr", None, "und"]), "x", 1))
    rows += [(900 + i, "new york city", "en", "x", 1) for i in range(40)]
    rows += [(1000, None, "de", "x", 1), (1001, "", "en", None, None), (1002, "tick tock " * 30_000, "en", "x", 1),
             (1003, "one two three four five. " * 50, "es", "x", 1), (1004, "... , ,", "it", "x", 1)]
    for top in (2000, 7):
        want = plain(rows, top, 10)
        assert len(want) > 20
        assert mined(spark, rows, top=top, min_count=10) == want


def test_no_phrases(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, "rare words only", "en", None, None), (2, None, None, None, None)]) == []


def test_tiles_and_sorted_codes_count_alike(monkeypatch):
    random_ids = np.random.default_rng(1)
    left, right = (np.minimum(random_ids.zipf(1.3, 20_000), 60) - 1 for _ in range(2))
    want = Counter((left * 61 + right).tolist())
    for tile in (4, 16, 1024):
        monkeypatch.setattr(phrases, "TILE", tile)
        codes, counts = phrases.count_pairs(left, right, 61)
        assert dict(zip(codes.tolist(), counts.tolist())) == want and (np.diff(codes) > 0).all()
