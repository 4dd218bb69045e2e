"""Corpus operators on small invented rows, against plain Python versions where results can be counted."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import contamination, licenses, near_duplicates, packing, quality, repeats, secrets, sharding, urls
from strata.llm.components import components

ODD_TEXTS = [None, "", " \t\n", "one", "Ünï çödé 日本 text", "a b  c \n d", "x" * 5000]


def table(spark, texts, **more):
    rows = [(i, t, *more.values()) for i, t in enumerate(texts)]
    names = "".join(f", {n} string" for n in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{names}")


def invented(rng, n):
    return [rng.choice("abcdefghijklmnop") + str(rng.randrange(400)) for _ in range(n)]


def groups_of(links, nodes):
    name = {n: n for n in nodes}
    while True:
        before = dict(name)
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
        if name == before:
            return name


def test_components_match_repeated_relabelling(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    got = {r["node"]: r["component"] for r in components(
        spark.createDataFrame([*links, (None, 5)], "a long, b long"), "a", "b").collect()}
    want = groups_of(links, {n for link in links for n in link})
    assert got == {n: want[n] for link in links if link[0] != link[1] for n in link}
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 10, 101])
def test_permutation_is_one_to_one(spark, total):
    rows = spark.range(total).select(sharding.permuted(F.col("id"), total, 7).alias("p")).collect()
    assert sorted(r["p"] for r in rows) == list(range(total))


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = table(spark, ["same"] * 20 + ODD_TEXTS, shard="old", _place="kept")
    once = sharding.shuffled_shards(rows, ["doc_id"], 4).collect()
    assert sorted(once) == sorted(sharding.shuffled_shards(rows.repartition(5), ["doc_id"], 4).collect())
    for shard in range(4):
        slots = sorted(r["slot"] for r in once if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (6, 7)
    assert {r["_place"] for r in once} == {"kept"}
    assert sharding.shuffled_shards(rows.limit(0), ["doc_id"], 4).count() == 0


def test_secrets_match_a_plain_scan_and_are_masked(spark):
    # All credentials are made up for this test.
    key = "AKIA" + "Q7" * 9
    texts = ["é password = 'hunter22' and TOKEN:abc secret=token : abcdefgh", f"{key} {'0a1b' * 8}",
             "id 7fKq2LxP9vRz4TbW8nYc1Mds", "id 3f2b8c1e-77aa-4d1e-9b3c-5d6e7f809a1b", "plain words only", *ODD_TEXTS]
    found = secrets.scan(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        want = sorted((m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(secrets.KINDS)
                      for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row["_known"]] == want
    assert [len(r["_random"]) for r in found[:5]] == [0, 0, 1, 0, 0]
    clean = [r["text"] for r in secrets.redacted(table(spark, texts)).orderBy("doc_id").collect()]
    assert clean[1] == "[secret] [secret]" and clean[4:] == texts[4:]
    assert "hunter22" not in clean[0] and clean[0].startswith("é [secret]")


def test_leaks_survive_one_replaced_word_and_spare_other_texts(spark):
    rng = random.Random(5)
    items = [invented(rng, 14), invented(rng, 60), invented(rng, 5)]
    changed = [[*items[0][:i], "other", *items[0][i + 1:]] for i in range(14)]
    texts = [" ".join(invented(rng, 30) + c + invented(rng, 3)) for c in changed]
    texts += [" ".join(items[1][20:45]).upper(), " ".join(items[1][:9]), " ".join(items[2]), *ODD_TEXTS]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.leaks(table(spark, texts), bench).collect()}
    assert found == {(i, 0) for i in range(14)} | {(14, 1), (16, 2)}
    kept = contamination.without_leaks(table(spark, texts), bench)
    assert sorted(r["doc_id"] for r in kept.collect()) == [15, *range(17, len(texts))]


def test_licenses_are_recognised_by_sentence(spark):
    texts = ["Words. Licensed under the Apache License, Version 2.0.\nMore.", "We like the MIT license a lot.",
             "released under the  MIT license!", *ODD_TEXTS]
    rows = table(spark, texts).select("doc_id", licenses.stated_licenses(F.col("text")).alias("l"))
    assert [r["l"] for r in rows.orderBy("doc_id").collect()] == [["Apache-2.0"], [], ["MIT"]] + [[]] * len(ODD_TEXTS)


def test_url_rules_and_mined_combinations(spark):
    url = ["http://WWW.Example.com/en/1?x", "http://example.com/en/", "https://a.net/es/x", "ftp://q.org", "no url", None]
    host, path = urls.host_and_path(F.col("url"))
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(url)], "i int, url string").select(
        "i", host.alias("host"), path.alias("path"), urls.matching_rule(host, path)["rule"].alias("rule"))
    assert [tuple(r)[1:] for r in rows.orderBy("i").collect()] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/", "example.com/en/"),
        ("a.net", "/es/x", "net/es/"), ("q.org", "", None), ("", "", None), ("", "", None)]
    judged = [(f"http://{a}.org/{b}/{i}", a == "win" and b == "play") for i in range(10)
              for a in ("win", "news") for b in ("play", "read")]
    mined = urls.mine_rules(spark.createDataFrame(judged, "url string, blocked boolean"), 0.1)
    assert mined == [["play", "win"]]
    tokens = spark.createDataFrame([(["win", "x", "play"],), (["win"],), ([],)], "t array<string>")
    assert [r[0] for r in tokens.select(urls.matches_any(F.col("t"), mined)).collect()] == [True, False, False]
    assert urls.mine_rules(spark.createDataFrame([], "url string, blocked boolean")) == []


def near_copies(rng):
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = invented(rng, rng.randrange(3, 90))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy).title())
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, block", [(11, 512), (12, 2)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "_MOST", 1)
    texts = near_copies(random.Random(seed))
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = groups_of(links, range(len(texts)))
    got = near_duplicates.duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), want[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.one_per_group(table(spark, texts, set_id="extra"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates.duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_repeated_passages_match_a_plain_search(spark):
    rng, width = random.Random(2), 12
    passage = invented(rng, 30)
    words = [t.split() for t in ("a b", "")] + [passage] * 3
    words += [invented(rng, rng.randrange(20)) + passage[rng.randrange(15):] + invented(rng, 5) for _ in range(10)]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - width + 1):
            first.setdefault(tuple(w[j:j + width]), i)
    want = {}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - width + 1) if first[tuple(w[j:j + width])] < i for k in range(j, j + width)}
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    rows = table(spark, ["\n".join(w) for w in words]).unionByName(
        spark.createDataFrame([(None, " ".join(passage))], "doc_id long, text string"))
    got = {r["doc_id"]: r["kept"] for r in repeats.without_repeats(rows, width).collect()}
    assert got == want | {None: " ".join(passage)}


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_word_encoder_equals_the_tokenizer():
    rng = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS] + [" lead", "trail ", "it's 12,5 <|endoftext|> x", "a\n b\t c", "q 　r"]
    texts += ["".join(rng.choices(" \n.'sé1ab", k=40)) for _ in range(300)]
    encoder = packing.WordEncoder(tokenizer_path())
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [list(memoryview(b).cast("I")) for b in encoder.encode(texts)] == want


def test_new_words_reach_the_tokenizer_as_one_text():
    texts = [" ".join(f"w{i}é{j}" for j in range(100)) for i in range(20)]
    encoder = packing.WordEncoder(tokenizer_path())
    encode, given = encoder._encode, []
    encoder._encode = lambda part: given.extend(part) or encode(part)
    got = encoder.encode(texts)
    assert len(given) == 1 + len(texts)
    assert got == encode(texts)


def test_words_are_encoded_one_by_one_if_the_tokenizer_changes_texts():
    from tokenizers import normalizers

    encoder = packing.WordEncoder(tokenizer_path())
    encoder.tokenizer.normalizer = normalizers.Replace("e", "some")
    texts = ["we see the sea", "e ee eee"]
    assert encoder.encode(texts) == encoder._encode(texts)


def best_fit(lengths, room):
    left = []
    for size in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(left) if r >= size]
        if fits:
            left[min(fits, key=left.__getitem__)] -= size
        else:
            left.append(room - size)
    return len(left)


@pytest.mark.parametrize("longest", [50, 100])
def test_packing_is_gapless_and_tight(spark, longest):
    rng = random.Random(6)
    lengths = [rng.randrange(1, longest + 1) for _ in range(400)] + [100, 100, 60, 40]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    rows = packing.packed(pieces, ["doc_id"], 100).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(rows) == len(lengths) and max(filled.values()) <= 100
    assert len(filled) <= best_fit(lengths, 100)
    if longest == 50:
        assert len(filled) == -(-sum(lengths) // 100)
    assert packing.packed(pieces.limit(0), ["doc_id"], 100).count() == 0


@pytest.mark.parametrize("counts", [{1: 5000}, {1: 5000, 2: 3000, 2000: 7}, {1: 1500, 700: 2}])
def test_thousands_of_empty_texts_are_packed(counts):
    plan = packing.plan_sequences(counts, 2048)
    placed = {size: sum(times * group.get(size, 0) for times, group in plan) for size in counts}
    assert placed == counts
    assert all(sum(size * n for size, n in group.items()) <= 2048 for _, group in plan)
    assert sum(times for times, _ in plan) == -(-sum(size * n for size, n in counts.items()) // 2048)


def test_long_documents_are_cut_with_the_remainder_first(spark):
    rows = packing.token_pieces(table(spark, ["a b c d e f g", None]), tokenizer_path(), 3).collect()
    assert [(r["doc_id"], r["piece"], r["start"], r["length"]) for r in rows] == [
        (0, 0, 0, 2), (0, 1, 2, 3), (0, 2, 5, 3), (1, 0, 0, 1)]


def test_quality_grades_unseen_texts(spark):
    rng = random.Random(8)

    def text(grade):
        words = invented(rng, 40)
        return " ".join([["nasty", "vile", "!!"][rng.randrange(3)] if grade == 0 and i % 9 == 0 else
                         w.upper() + "!!" if grade == 1 else w for i, w in enumerate(words)])

    rated = [(text(i % 3), i % 3) for i in range(900)]
    grader = quality.fit(spark.createDataFrame(rated[:600], "text string, grade int"))
    judged = spark.createDataFrame(rated[600:], "text string, grade int").select(
        "grade", quality.graded(F.col("text"), grader).alias("g")).collect()
    right = sum((r["g"]["good_probability"] >= 0.5) == (r["grade"] == 2) for r in judged)
    assert right / len(judged) > 0.95
    odd = table(spark, ODD_TEXTS).select(quality.graded(F.col("text"), grader).alias("g")).collect()
    assert all(0 <= r["g"]["expected_grade"] <= 2 for r in odd)
    assert len(quality.fit(
        spark.createDataFrame([], "text string, grade int")).features) == 0


def test_helper_columns_do_not_clash_with_the_callers(spark):
    rows = spark.createDataFrame([(1, 5, "a", "b", "c"), (2, 7, "d", "e", "f")],
                                 "doc_id long, length long, _place string, _from string, _row string")
    for result in (packing.packed(rows, ["doc_id"], 20), sharding.shuffled_shards(rows, ["doc_id"], 2)):
        assert sorted(tuple(r)[:5] for r in result.select(*rows.columns).collect()) == sorted(map(tuple, rows.collect()))
