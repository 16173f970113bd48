"""Document quality as an ordinal grade, from hashed words and the shape of the text.

One sparse set of weights gives a document's place on a line; ordered thresholds cut the line into
grades. Words count by their beginnings, look-alike letters replaced. Grades are 0 (poor), 1 (well written but toxic) and 2 (good).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table, whole_text
from fleetscope.llm.toxicity import folded, is_held_out

GRADES = 3
BUCKETS = 1 << 16

#: Graded documents to learn from at most; where there are more, those with the smallest id hashes.
LEARN_FROM = 12_000

STEPS, RATE = 200, 0.05

#: How far each step pulls weights to zero, so that only words which tell grades apart keep one.
SHRINK = 1e-3

#: Letters of a word that count.
BEGINNING = 6


def shape(text: str, words: list[str]) -> list[str]:
    """Coarse measures of a text as words of their own, so that they are hashed with the others."""
    lines = text.split("\n")
    n = max(len(words), 1)
    shares = {
        "distinct": len(set(words)) / n,
        "repeats": sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        "lines": len(set(lines)) / len(lines),
        "signs": sum(text.count(c) for c in "#$%&*|<>{}=~^") / max(len(text), 1) * 4,
        "length": len(text) / n / 20,
    }
    return [f"\n{name} {min(int(10 * share), 10)}" for name, share in shares.items()] + [f"\nwords {int(math.log2(n))}"]


def features(text: str) -> np.ndarray:
    """The distinct buckets of the beginnings of a text's words, and of its shape."""
    marks = {word[:BEGINNING] for word in folded(text).split()}.union(shape(text, text.lower().split()))
    return np.unique(pd.util.hash_array(np.array(list(marks), object), categorize=False) % BUCKETS).astype(np.int32)


def tails(places: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each document the probabilities of grade 1 or better, grade 2 or better, and so on."""
    return 1 / (1 + np.exp(-np.clip(places[:, None] - thresholds, -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of greatest likelihood, by Adam over all rows at each step.

    Every grade counts as much as the others, however few rows have it.
    The thresholds are the first one and the logarithms of the gaps, so their order can't change.
    """
    weights, gaps = np.zeros(BUCKETS), np.array([-1.0] + [0.0] * (GRADES - 2))
    if not rows:
        return weights, np.cumsum([gaps[0], *np.exp(gaps[1:])])
    sizes = np.array([len(row) for row in rows])
    starts, all_buckets = np.cumsum(sizes) - sizes, np.concatenate(rows)
    each = np.arange(len(rows))
    even = (len(rows) / GRADES / np.maximum(np.bincount(grades, minlength=GRADES), 1))[grades]
    mean, square = np.zeros(BUCKETS + len(gaps)), np.zeros(BUCKETS + len(gaps))
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum([gaps[0], *np.exp(gaps[1:])])
        above = tails(np.add.reduceat(weights[all_buckets], starts), thresholds)
        cumulative = np.column_stack([np.ones(len(rows)), above, np.zeros(len(rows))])
        likelihood = np.maximum(cumulative[each, grades] - cumulative[each, grades + 1], 1e-9)
        slopes = cumulative * (1 - cumulative)
        lower, upper = even * slopes[each, grades] / likelihood, even * slopes[each, grades + 1] / likelihood
        by_place = lower - upper
        by_threshold = np.array([(upper * (grades == k)).sum() - (lower * (grades == k + 1)).sum() for k in range(GRADES - 1)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1] * np.array([1.0, *np.exp(gaps[1:])])
        slope = np.concatenate([np.bincount(all_buckets, np.repeat(by_place, sizes), BUCKETS), by_gap]) / len(rows)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        change = pace * mean / (1 - 0.9**step)
        weights, gaps = weights + change[:BUCKETS], gaps + change[BUCKETS:]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - SHRINK * pace[:BUCKETS], 0)
    return weights, np.cumsum([gaps[0], *np.exp(gaps[1:])])


def learn(docs: DataFrame, ratings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the texts of ``docs (doc_id, text)`` that ``ratings (doc_id, grade)`` grades, ``LEARN_FROM`` at most.

    Of different texts that share a rated id, the first in order counts. Other columns are not read.
    """
    chosen = ratings.where("grade IS NOT NULL").select(F.col("doc_id").alias("rated"), F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("rated"), "rated").limit(LEARN_FROM)
    # The ratings are few by the limit above.
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    rated = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("rated"))
    rows = rated.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id", "grade"]].assign(buckets=[features(text).tobytes() for text in frame["text"]])

    known = rows.mapInPandas(hashed, "doc_id long, grade int, buckets binary").toPandas().sort_values(["doc_id", "grade"])
    return fit([np.frombuffer(row, np.int32) for row in known["buckets"]], known["grade"].to_numpy(np.int64))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: expected grade, the probability of each grade or better, and whether to keep it.

    Labels give the grades to learn from; one document in three is ``held_out`` of learning.
    ``kept`` asks that grade 1 or better be likelier than not. Null texts count as empty; rows that
    repeat are returned each time. Without labels every document gets the same grade.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    grade = F.col("quality") * (F.lit(2) - F.coalesce("toxic", F.lit(0)))
    weights, thresholds = learn(docs, labels.where(~is_held_out()).select("doc_id", grade.alias("grade")))
    model = spark.sparkContext.broadcast((weights, thresholds))

    @F.pandas_udf("array<double>")
    def above(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, thresholds = model.value
        for texts in batches:
            places = np.array([weights[features(text)].sum() for text in texts])
            yield pd.Series(list(tails(places, thresholds)))

    scored = docs.select("doc_id", is_held_out().alias("held_out"), above(whole_text("text")).alias("above"))
    return scored.select(
        "doc_id",
        "held_out",
        F.aggregate("above", F.lit(0.0), lambda a, p: a + p).alias("expected_grade"),
        F.col("above")[0].alias("at_least_1"),
        F.col("above")[1].alias("at_least_2"),
        (F.col("above")[0] >= 0.5).alias("kept"),
    )
