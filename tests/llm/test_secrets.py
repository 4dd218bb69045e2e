"""Secrets next to known credentials and allow-listed parts; all credentials are made up for this test."""

from __future__ import annotations

import hashlib
import random
import string

from strata.llm import secrets


def test_the_rest_of_a_run_is_scanned(spark):
    key, letters = "7fKq2LxP9vRz4TbW8nYc1MdsGh5J", "qWxZrTkPmBvNsLdGhJfYcQaE"
    uuid = "3f2b8c1e-77aa-4d1e-9b3c-5d6e7f809a1b"
    texts = [f"AKIA{'Q7' * 8}/{key}", f"see /files/2024/05/{key} there", f"{uuid}/{key}", f"{letters} end",
             uuid, "iVBORw0KGgo" + key, "/files/2024/05/picture.png", "Geschwindigkeitsbegrenzungen", "x" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r["text"] for r in secrets.redacted(rows).orderBy("doc_id").collect()]
    assert all(key not in t and "[secret]" in t for t in clean[:3]), clean
    assert letters not in clean[3] and "[secret]" in clean[3]
    assert clean[4:] == texts[4:]


def test_ordinary_names_stay_and_random_strings_of_every_kind_go(spark):
    # All keys are random strings made up for this test.
    names = ["AbstractFileContextBasedCheckpointFileManager", "BarrierJobUnsupportedRDDChainException",
             "AdvancedTlsX509KeyManager", "org/example/warehouse/PartitionedTableCatalog", "MAXIMUM_BROADCAST_TABLE_SIZE",
             "unbreakable_column_names_with_words"]
    rng = random.Random(9)
    alphabets = [string.ascii_letters, string.ascii_letters + string.digits, string.ascii_uppercase + string.digits]
    keys = ["".join(rng.choices(a, k=40)) for a in alphabets for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(names + keys)), "doc_id long, text string")
    clean = [r["text"] for r in secrets.redacted(rows).orderBy("doc_id").collect()]
    assert clean[:len(names)] == names
    assert sum("[secret]" in t for t in clean[len(names):]) >= 0.95 * len(keys)


def test_other_columns_keep_their_values(spark):
    # The password is made up for this test.
    rows = spark.createDataFrame([("a", "password=hunter22", "b", 17, None)],
                                 "_known string, text string, _others string, n_chars long, `a.b` string")
    out = secrets.redacted(rows)
    assert out.columns == rows.columns
    assert tuple(out.first()) == ("a", "[secret]", "b", 8, None)
    assert secrets.redacted(rows.limit(0)).count() == 0


def test_each_kind_is_counted_wherever_it_stands(spark, tmp_path):
    # All credentials are made up for this test.
    access, digits = "AKIA" + "Q7" * 8, "0a1b2c3d" * 3
    texts = [f"password=hunter22 {digits}", f"{access} {access} token: abcdef", digits, f"{digits} {access}",
             "password=hunter22 secret=hunter33 api_key=short", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    out = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in out] == [
        (1, 0, 1), (1, 2, 0), (0, 0, 1), (0, 1, 1), (2, 0, 0), (0, 0, 0)]
    assert out[0]["base_sha256"] == hashlib.sha256(b"assign:0:17,hex:18:42").hexdigest()
