"""Secrets in texts: credential patterns, and strings too random to be words.

Three patterns find credentials of known shape.  For the rest, candidate
strings (what known credentials and allow-list patterns leave of long unbroken
runs with letters) are read through a sliding window: the window's Shannon entropy follows from its character counts,
which change by one character in and one out at each step.  A candidate is
reported where the entropy reaches the threshold of its character class, unless it reads like an ordinary name such
as ``CheckpointFileManager``.  Everything is column expressions evaluated
where the text is, so no row moves.
"""

from __future__ import annotations

from math import log2
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: kind, pattern, group whose length counts, least length; a match that is too short is dropped but still consumed.
KINDS = (("assign", ASSIGNMENT, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character class of a candidate, and the bits a window's entropy must reach; the first class that fits counts.
CLASSES = (("^[^0-9]+$", 4.0), ("^[0-9A-Fa-f-]+$", 3.0), ("^[a-z0-9_-]+$|^[A-Z0-9_-]+$", 3.6), ("", 3.8))
#: Signs that a candidate is no name made of words: a letter after a digit, a letter or two on their own (but for short
#: words), or many consonants in a row.  Without lower case, names show fewer of them, so the last sign is stricter.
UNLIKE_NAMES = "|".join((
    "[0-9][a-z]",
    "(?<![A-Za-z])[a-z](?![a-z])",
    "(?!As|At|By|Co|Do|Id|If|In|Is|My|No|Of|On|Or|Re|To|Un|Up)[A-Z][a-z](?![a-z])",
    "[b-df-hj-np-tv-xz]{5}|[B-DF-HJ-NP-TV-XZ]{6}|q(?!u)",
    "^[^a-z]*(?:[0-9][A-Z]|[B-DF-HJ-NP-TV-XZ]{5})[^a-z]*$",
))
#: Random-looking parts that are no secrets: UUIDs, runs of the alphabet or of digits, image data, dates in paths.
ALLOWED = (
    "(?<![0-9a-zA-Z])[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])",
    "(?i:abcdefghij|0123456789|1234567890)",
    "^(?:iVBORw0KGgo|/9j/4AAQ).*",
    "/(?:19|20)[0-9]{2}/[0-9]{1,2}/",
)
_SPAN = "array<struct<start:int,rank:int,stop:int>>"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, rank: int, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points, end exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length) if group else hits

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["0"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["1"]).alias("stop"))
        return F.struct((start + F.coalesce(x["1"], F.lit(0))).alias("at"),
                        F.when(x["2"] >= least, F.array_append(state["found"], span)).otherwise(state["found"])
                        .alias("found"))

    found = F.aggregate(F.arrays_zip(gaps, hits, sizes),
                        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found")),
                        step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _count_up(counts: Column, at: Column, by: int) -> Column:
    return F.concat(F.slice(counts, F.lit(1), at - 1), F.array(F.element_at(counts, at) + by),
                    F.slice(counts, at + 1, F.lit(128)))


def _random_part(candidate: Column) -> Column:
    """(first, last) character of the windows whose entropy reaches the class threshold, or NULL.

    A window of n characters with counts c has entropy log2(n) - sum(c log2 c) / n.
    """
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(least)
    terms = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)])

    def scan(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            return _bind(F.element_at(codes, i), lambda new: _bind(
                F.when(i > WINDOW, F.element_at(codes, i - WINDOW)), lambda old: _bind(
                    F.when(old.isNotNull(), _count_up(state["counts"], old, -1)).otherwise(state["counts"]),
                    lambda counts: _bind(
                        state["sum"] + F.element_at(terms, F.element_at(counts, new) + 2)
                        - F.element_at(terms, F.element_at(counts, new) + 1)
                        + F.when(old.isNull(), 0.0).otherwise(
                            F.element_at(terms, F.element_at(state["counts"], old))
                            - F.element_at(terms, F.element_at(state["counts"], old) + 1)),
                        lambda total: _bind(
                            (i >= WINDOW) & (F.lit(log2(WINDOW)) - total / WINDOW >= state["least"]),
                            lambda hot: F.struct(
                                _count_up(counts, new, 1).alias("counts"), total.alias("sum"),
                                state["least"].alias("least"),
                                F.when(hot & state["first"].isNull(), i - WINDOW).otherwise(state["first"])
                                .alias("first"),
                                F.when(hot, i).otherwise(state["last"]).alias("last")))))))

        return F.aggregate(
            F.sequence(F.lit(1), F.size(codes)),
            F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), least.alias("least"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last")),
            step, lambda state: F.when(state["first"].isNotNull(),
                                       F.struct(state["first"].alias("first"), state["last"].alias("last"))))

    return _bind(F.transform(F.split(candidate, ""), F.ascii), scan)


def _between(span: Column, cuts: Column) -> Column:
    """The parts of ``span`` outside all ``cuts`` that fill a window."""
    def step(state: Column, cut: Column) -> Column:
        part = F.struct(state["at"].alias("start"), span["rank"].alias("rank"), cut["start"].alias("stop"))
        return F.struct(F.greatest(state["at"], cut["stop"]).alias("at"),
                        F.when(cut["start"] - state["at"] >= WINDOW, F.array_append(state["parts"], part))
                        .otherwise(state["parts"]).alias("parts"))

    end = F.struct(span["stop"].alias("start"), span["rank"].alias("rank"), span["stop"].alias("stop"))
    return F.aggregate(F.array_append(F.array_sort(cuts), end),
                       F.struct(span["start"].alias("at"), F.array().cast(_SPAN).alias("parts")),
                       step, lambda state: state["parts"])


def _random_strings(text: Column, known: Column, rank: int, allowed: Sequence[str]) -> Column:
    """Spans of high-entropy parts of candidates, outside ``known`` spans and ``allowed`` patterns."""
    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            (s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["stop"] + by).alias("stop")))

    def inside(span: Column) -> Column:
        return F.substring(text, span["start"] + 1, span["stop"] - span["start"])

    def left_over(span: Column) -> Column:
        cuts = F.filter(known, lambda k: (k["start"] < span["stop"]) & (span["start"] < k["stop"]))
        if allowed:
            cuts = F.concat(cuts, moved(_bind(inside(span), lambda run: _matches(
                run, "|".join(f"(?:{p})" for p in allowed), rank, 0, 1)), span["start"]))
        return _between(span, cuts)

    def judge(span: Column) -> Column:
        return _bind(inside(span), lambda candidate: _bind(
            F.when(candidate.rlike("[A-Za-z]") & candidate.rlike(UNLIKE_NAMES), _random_part(candidate)),
            lambda part: F.when(part.isNotNull(), F.struct(
                (span["start"] + part["first"]).alias("start"), span["rank"].alias("rank"),
                (span["start"] + part["last"]).alias("stop")))))

    parts = F.flatten(F.transform(_matches(text, CANDIDATE, rank, 0, WINDOW), left_over))
    return F.filter(F.transform(parts, judge), lambda s: s.isNotNull())


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> tuple[Column, Column]:
    """(spans of the known patterns, spans of random strings): arrays of (start, rank, stop).

    ``rank`` 0 to 2 is the pattern's place in ``KINDS``, 3 a random string.
    ``allowed`` patterns are cut out of random strings only.  NULL and empty texts have no
    spans.  Compute the first column before the second refers to it.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.array_sort(F.concat(*[_matches(text, p, rank, g, n) for rank, (_, p, g, n) in enumerate(KINDS)]))
    return known, _random_strings(text, F.col("_known"), len(KINDS), allowed)


def scan(rows: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add the arrays ``_known`` and ``_random`` of secret spans in ``text`` to every row."""
    known, random = secret_spans(F.col("text"), allowed)
    return rows.withColumn("_known", known).withColumn("_random", random)


def redacted(rows: DataFrame, mark: str = "[secret]", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all other columns and all rows stay as they are.

    Overlapping spans are replaced together.  ``n_chars``, where present, follows the new text.
    """
    spans = F.array_sort(F.concat("_known", "_random"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        piece = F.concat(F.substring("text", state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"),
                        F.when(fresh, F.array_append(state["parts"], piece)).otherwise(state["parts"]).alias("parts"))

    clean = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
        lambda state: F.concat(F.array_join(state["parts"], ""),
                               F.substring(F.col("text"), state["at"] + 1, F.char_length("text"))))
    found = F.size("_known") + F.size("_random") > 0
    others = [c for c in rows.columns if c != "text"]
    # The caller's other columns travel in a struct, so none can clash with the spans.
    scanned = scan(rows.select("text", F.struct(F.lit(0), *[rows[f"`{c}`"] for c in others]).alias("_others")), allowed)
    out = scanned.select("_others", F.when(found, clean).otherwise(F.col("text")).alias("text"), found.alias("_found"))
    columns = {c: F.col("_others").getField(c) for c in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("_found"), F.char_length("text").cast("bigint")).otherwise(columns["n_chars"])
    return out.select(*[columns[c].alias(c) for c in rows.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in KINDS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known kind its text holds, and where all secrets lie.

    ``spans`` lists kind:start:end by start; ``base_sha256`` is the digest of the same list without random strings.
    """
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("_known", lambda s: s["rank"] == rank)).cast("bigint").alias(f"n_{kind[0]}")
              for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("_known")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("_known", "_random"))).alias("spans"))
