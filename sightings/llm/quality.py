"""Text quality by ordinal regression on graded ratings.

A document's latent quality is a sum of weights, shared by all grades, over hashed features of
its text. Ordered thresholds cut the latent scale into grades: the probability of a grade of at
most g is the logistic function of threshold g less the latent quality. Expected grade and the
probability of the top grades follow from it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings.llm.arrow import per_value
from sightings.llm.memo import Memo
from sightings.llm.words import fold
from sightings.session import ship_package

FEATURES = 1 << 18
SAMPLE_ROWS = 8_000
ROUNDS = 200
FINAL_ROUNDS = 1000
PENALTY = 1.3
GRADES = 3
STEM = 4

_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SCORES = "struct<expected_grade:double,top_probability:double>"
_SCORES_ARROW = pa.struct([("expected_grade", pa.float64()), ("top_probability", pa.float64())])


def slot(feature: bytes) -> int:
    return xxhash.xxh64_intdigest(feature) % FEATURES


def text_features(raw: bytes | None) -> set[bytes]:
    """Distinct words of a text with their stems, and its measures, each in one of a few steps."""
    raw = raw or b""
    words = fold(raw).split()
    distinct = set(words)
    size = max(1, len(raw))
    measures = {
        b"length": math.log2(1 + len(words)) / 2,
        b"distinct": 8 * len(distinct) / max(1, len(words)) + (len(words) > 200) * 16,
        b"symbols": 24 * (size - len(raw.translate(None, _SYMBOLS))) / size,
        b"upper": 10 * (size - len(raw.translate(None, _UPPER))) / size,
        b"digits": 10 * (size - len(raw.translate(None, _DIGITS))) / size,
    }
    # Upper-case marks keep these apart from the words, which are all in lower case.
    stems = {b"S" + word[:STEM] for word in distinct if len(word) > STEM}
    return distinct | stems | {b"M:%s:%d" % (name, int(value)) for name, value in measures.items()}


class OrdinalModel:
    """Weights per feature slot and ordered thresholds between the grades 0, 1, ..."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds
        self.known = Memo(lambda feature: float(weights[slot(feature)]), 300_000)

    def latent(self, raw: bytes | None) -> float:
        return sum(map(self.known.__getitem__, text_features(raw)))

    def score(self, raw: bytes | None) -> dict:
        above = 1 / (1 + np.exp(np.clip(self.thresholds - self.latent(raw), -50, 50)))
        return {"expected_grade": float(above.sum()), "top_probability": float(above[-1])}


def fit(slots: np.ndarray, rows: np.ndarray, grades: np.ndarray, n_grades: int = GRADES) -> OrdinalModel:
    """Fit in two passes: `slots[i]` is a feature of document `rows[i]`.

    The first has a penalty on the weights' size that leaves only features which tell grades
    apart, so words that say nothing about quality can't add up in long texts. It grows with
    the root of a feature's documents, as chance does. The second fits the weights of these few
    almost freely.
    """
    share = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / len(grades), 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    used, column, count = np.unique(slots, return_inverse=True, return_counts=True)
    common = count[column] >= 3
    slots, column, rows = slots[common], column[common], rows[common]
    weights, _ = _descend(column, rows, grades, len(used), start, PENALTY * count**0.5, ROUNDS)
    telling = weights[column] != 0
    used, column = np.unique(slots[telling], return_inverse=True)
    weights, cuts = _descend(column, rows[telling], grades, len(used), start, 0.5, FINAL_ROUNDS)
    dense = np.zeros(FEATURES)
    dense[used] = weights
    return OrdinalModel(dense, cuts)


def _descend(
    column: np.ndarray, rows: np.ndarray, grades: np.ndarray, width: int, cuts: np.ndarray, penalty: np.ndarray | float, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by proximal gradient descent with a step size for each."""
    n, top = len(grades), len(cuts) + 1
    weights, squares, cut_squares = np.zeros(width), np.full(width, 1e-8), np.full(len(cuts), 1e-8)
    for _ in range(rounds):
        latent = np.bincount(rows, weights[column], minlength=n)
        ends = np.concatenate([[-np.inf], cuts, [np.inf]])
        with np.errstate(over="ignore"):
            high = 1 / (1 + np.exp(latent - ends[grades + 1]))
            low = 1 / (1 + np.exp(latent - ends[grades]))
        chance = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        gradient = np.bincount(column, (slope_high - slope_low)[rows], minlength=width)
        squares += gradient**2
        step = 0.5 / np.sqrt(squares)
        moved = weights - step * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        of_cuts = np.bincount(grades, slope_low, minlength=top)[1:] - np.bincount(grades, slope_high, minlength=top)[:-1]
        cut_squares += of_cuts**2
        cuts = np.maximum.accumulate(cuts - 0.5 * of_cuts / np.sqrt(cut_squares))
    return weights, cuts


def graded(labels: DataFrame) -> DataFrame:
    """Grades of rated documents: 0 poor, 1 well written but toxic, 2 well written and clean."""
    good = F.col("quality") >= 1
    toxic = F.coalesce("toxic", F.lit(0)) >= 1
    return labels.where("quality is not null").select(
        "doc_id", F.when(good & ~toxic, 2).when(good, 1).otherwise(0).alias("grade")
    )


def train(documents: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit on at most `sample_rows` rated documents; None if none is rated.

    The sample is the ratings with the lowest hash of their doc_id, so it is the same each time.
    Only the hashed features of these documents reach the driver.
    """
    ship_package(documents.sparkSession)
    sample = ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(sample_rows)
    slots = per_value(lambda: lambda raw: [slot(x) for x in text_features(raw)], "array<int>", pa.list_(pa.int32()))
    rated = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = rated.select("grade", slots(F.col("text").cast("binary")).alias("slots")).toArrow()
    if not len(table):
        return None
    lists = table["slots"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
    return fit(lists.flatten().to_numpy(), rows, table["grade"].to_numpy())


def quality(spark: SparkSession, text: Column, model: OrdinalModel) -> Column:
    """Struct of `expected_grade` and `top_probability` for each whole text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.weights, model.thresholds))
    return per_value(lambda: OrdinalModel(*shared.value).score, _SCORES, _SCORES_ARROW)(text.cast("binary"))


def select_documents(
    documents: DataFrame, ratings: DataFrame, least_probability: float = 0.5, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The documents that probably have the top grade, with all columns and their scores.

    Scores come in a column `quality`, which replaces one of that name. NULL and empty texts are
    scored like others. Without ratings nothing can be judged: all stay, with NULL scores.
    """
    model = train(documents, ratings, sample_rows)
    if model is None:
        return documents.withColumn("quality", F.lit(None).cast(_SCORES))
    scored = documents.withColumn("quality", quality(documents.sparkSession, F.col("text"), model))
    return scored.where(F.col("quality.top_probability") >= least_probability)
