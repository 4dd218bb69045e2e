"""Whole standard licence texts, and a notice in a source file's comment."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from strata.llm.licenses import stated_licenses

TEXTS = Path(__file__).parent / "license_texts"
NAMES = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0",
         "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MIT": "MIT", "MPL-2.0": "MPL-2.0"}


def test_standard_texts_are_recognised(spark):
    texts = {name: (TEXTS / f"{file}.txt").read_text() for file, name in NAMES.items()}
    bsd = texts["BSD-3-Clause"]
    texts["BSD-2-Clause"] = bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):]
    header = texts["Apache-2.0"][texts["Apache-2.0"].index("Licensed under the Apache"):]
    rows = [*texts.items(), ("Apache-2.0", "# " + header.replace("\n", "\n# "))]
    found = spark.createDataFrame(rows, "name string, text string").select("name", stated_licenses(F.col("text")))
    assert [(name, [x for x in got if x != "all-rights-reserved"]) for name, got in found.collect()] == [
        (name, [name]) for name, _ in rows]
