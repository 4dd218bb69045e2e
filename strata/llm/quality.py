"""Quality grades for documents: ordinal regression on hashed words.

Rated documents teach one weight per hashed feature and two ordered thresholds
(a cumulative-link model): the chance that a grade exceeds k is
sigmoid(score - threshold[k]).  All thresholds share the weights, so every
rating informs the whole scale.  Grades: 0 toxic, 1 poor, 2 good.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import wordhash
from strata.sources.tables import read_table

#: Rated documents to learn from, at most; they are chosen by a hash of their ids.
TRAINING_DOCUMENTS = 12_000
FEATURES = 1 << 18
#: Documents at least this likely to have the best grade are kept.
LEAST_GOOD = 0.5
#: Features below this number tell a text's shape, the others are hashed words.
_SHAPES = 64
#: Words in fewer rated documents than this teach nothing.
LEAST_DOCUMENTS = 8
STEPS, SPARSITY = 300, 2e-4
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_MARK = wordhash.PUNCTUATION & ~wordhash.WHITE_SPACE


class Grader(NamedTuple):
    """Sparse weights by feature number, and the ordered thresholds between grades."""
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array, wanted: np.ndarray | None = None):
    """Yield (number of the first text, number of texts, text of each feature, feature): distinct pairs.

    ``wanted`` limits the result to these features (a mask over all).
    """
    for at, data, offsets in wordhash.chunks(texts):
        found = wordhash.words(data, offsets, wordhash.PUNCTUATION, lower=True)
        n = len(offsets) - 1
        owner = np.repeat(np.arange(n), np.diff(found.first))
        word = _SHAPES + (found.hashes % np.uint64(FEATURES - _SHAPES)).astype(np.int64)

        def share(kind: np.ndarray, of: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(kind[data])])[offsets]
            return np.diff(sums) / np.maximum(of, 1)

        size = np.diff(offsets)
        pairs = owner * FEATURES + word
        if wanted is not None:
            pairs = pairs[wanted[word]]
        repeats = np.diff(np.concatenate([[0], np.cumsum(_fresh(found, owner))])[found.first])
        shapes = [share(_UPPER, np.diff(np.concatenate([[0], np.cumsum(_LETTER[data])])[offsets])),
                  share(_MARK, size) * 4, repeats / np.maximum(np.diff(found.first), 1)]
        for i, value in enumerate(shapes):
            shape = i * 16 + np.minimum(value * 16, 15).astype(np.int64)
            shape = np.arange(n) * FEATURES + shape
            pairs = np.concatenate([pairs, shape if wanted is None else shape[wanted[shape % FEATURES]]])
        pairs = np.unique(pairs)
        yield at, n, pairs // FEATURES, pairs % FEATURES


def _fresh(found: wordhash.Words, owner: np.ndarray) -> np.ndarray:
    """1 for words that differ from the word before them in the same text."""
    if not len(owner):
        return np.zeros(0, np.int64)
    return np.concatenate([[1], (np.diff(found.hashes.view(np.int64)) != 0) | (np.diff(owner) != 0)]).astype(np.int64)


def fit(rated: DataFrame, most: int = TRAINING_DOCUMENTS) -> Grader:
    """Learn from rows of (text, grade), grade 0 to 2; the caller bounds their number by ``most``.

    Proximal gradient descent with per-weight step sizes; weights that do not
    earn their keep become zero.  Without rated rows every document is good.
    """

    def encoded(batches):
        for batch in batches:
            rows = [np.zeros(0, np.int32)] * batch.num_rows
            for at, n, text, feature in _features(batch.column(0)):
                for i, own in enumerate(np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, n)))):
                    rows[at + i] = own
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column(1)], ["f", "grade"])

    # Texts are turned into features where they are read; only those are gathered.
    table = rated.select("text", F.col("grade").cast("int")).mapInArrow(
        encoded, "f array<int>, grade int").limit(most).toArrow()
    if not table.num_rows:
        return Grader(np.zeros(0, np.int64), np.zeros(0), np.array([-2.0, -1.0]))
    lists = table.column("f").combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
    grade = table.column("grade").to_numpy()
    feature = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(grade)), lists.value_lengths().to_numpy())
    common = np.bincount(feature, minlength=FEATURES) >= min(LEAST_DOCUMENTS, 1 + len(grade) // 50)
    row, feature = row[common[feature]], feature[common[feature]]
    names, feature = np.unique(feature, return_inverse=True)
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    # thresholds: the first, and the logarithm of the distance to the second, so that they stay ordered
    cut, cut_squares = np.array([-2.0, 0.0]), np.full(2, 1e-8)
    balance = (len(grade) / (3 * np.maximum(np.bincount(grade, minlength=3), 1)))[grade] ** 0.5
    for _ in range(STEPS):
        score = np.bincount(row, weights[feature], len(grade))
        low, gap = cut[0], np.exp(cut[1])
        above = [1 / (1 + np.exp(-np.clip(score - t, -30, 30))) for t in (low, low + gap)]
        chance = np.choose(grade, [1 - above[0], above[0] - above[1], above[1]]).clip(1e-9)
        slope = [a * (1 - a) for a in above]
        by_low = np.choose(grade, [slope[0], -slope[0], np.zeros(len(grade))]) / chance * balance
        by_high = np.choose(grade, [np.zeros(len(grade)), slope[1], -slope[1]]) / chance * balance
        gradient = np.bincount(feature, (by_low + by_high)[row], len(names)) / len(grade)
        squares += gradient ** 2
        pace = 0.3 / np.sqrt(squares)
        weights -= pace * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * SPARSITY, 0)
        gradient = -np.array([(by_low + by_high).mean(), by_high.mean() * gap])
        cut_squares += gradient ** 2
        cut = cut - 0.1 * gradient / np.sqrt(cut_squares)
    used = weights != 0
    return Grader(names[used], weights[used], np.array([cut[0], cut[0] + np.exp(cut[1])]))


def graded(text: Column, grader: Grader) -> Column:
    """Struct of ``expected_grade`` (0 to 2) and ``good_probability`` (of grade 2) for each text."""

    @F.arrow_udf("struct<expected_grade:double,good_probability:double>")
    def judge(texts: pa.Array) -> pa.Array:
        wanted = np.zeros(FEATURES, bool)
        wanted[grader.features] = True
        weights = np.zeros(FEATURES)
        weights[grader.features] = grader.weights
        score = np.zeros(len(texts))
        for at, n, own, feature in _features(texts, wanted):
            score[at:at + n] = np.bincount(own, weights[feature], n)
        above = [1 / (1 + np.exp(-np.clip(score - t, -500, 500))) for t in grader.thresholds]
        return pa.StructArray.from_arrays([pa.array(above[0] + above[1]), pa.array(above[1])],
                                          ["expected_grade", "good_probability"])

    # A deterministic function would run a second time for a filter on its result.
    return judge.asNondeterministic()(text)


def rated_documents(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, grade) of at most ``most`` labelled documents, chosen by a hash of their ids."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    chosen = (labels.select(F.col("doc_id"), grade.alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents more likely good than not, unchanged.

    NULL and empty texts are graded like any other text without words.  Works
    the same for repeated rows and NULL ids.
    """
    grader = fit(rated_documents(documents, labels))
    return documents.where(graded(F.col("text"), grader)["good_probability"] >= LEAST_GOOD)


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that pass the quality classifier, with expected grade and the probability of the best grade."""
    documents = read_table(spark, tables_dir, "documents")
    grader = fit(rated_documents(documents, read_table(spark, tables_dir, "labels")))
    judged = documents.select("doc_id", graded(F.col("text"), grader).alias("grade"))
    return judged.select("doc_id", "grade.*").where(F.col("good_probability") >= LEAST_GOOD)
