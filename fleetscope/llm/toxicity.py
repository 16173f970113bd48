"""Toxicity by a weighted lexicon, learned from labelled documents.

Texts are folded first, so that look-alike letters, accents, spaced-out letters and
digits in place of letters don't hide a word. An Aho-Corasick automaton finds the lexicon's word beginnings; words and phrases known
to be harmless are exceptions. The weights found, against the length of the text, give the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import stored, table, whole_text
from fleetscope.llm.near_join import BAND_ROWS, HASHES, shingle_sets, signature

#: Labelled documents to learn from at most; where there are more, those with the smallest id hashes.
LEARN_FROM = 20_000

#: Shortest and longest word beginnings that the lexicon may hold; shorter words count whole.
SHORTEST, LONGEST = 4, 10

#: Share of equal MinHash values from which two texts count once in learning.
ALIKE = 0.5

THRESHOLD = 0.7

# Letters of other scripts that look like Latin ones, and signs written in place of letters.
LOOK_ALIKES = dict(
    zip("авекмнорстухіјѕԁցӏαεικνορτυχ", "abekmhopctyxijsdgiaeikvoptux", strict=True)
) | dict(zip("0134578@$", "oieastbas", strict=True))

#: Everything else in ASCII that isn't a letter parts words.
FOLD = str.maketrans(
    LOOK_ALIKES
    | {chr(c): " " for c in range(128) if not chr(c).isalnum() and chr(c) not in LOOK_ALIKES}
    | {chr(c): None for c in range(0x300, 0x370)}
    | {c: None for c in "­​‌‍⁠﻿"}
)


# Single letters with the same kind of gap between them, three letters or more; with spaces, four.
SPACED = re.compile(r"(?<!\w)[^\W\d_](?:(?:[.*·-][^\W\d_]){2,}|(?: [^\W\d_]){3,})(?!\w)")
INNER_MARK = re.compile(r"(?<=[^\W\d_])!(?=[^\W\d_])")


def folded(text: str) -> str:
    """``text`` in lower case with look-alikes replaced and disguises undone, every word after one space."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    text = SPACED.sub(lambda found: re.sub(r"\W", "", found[0]), text.lower())
    if "!" in text:
        text = INNER_MARK.sub("i", text)
    return f" {' '.join(text.translate(FOLD).split())} "


def beginnings(text: str) -> set[str]:
    """The word beginnings in a folded text, each after its space, and its short words between spaces."""
    words = set(text.split())
    short = {f" {word} " for word in words if len(word) < SHORTEST}
    return short | {f" {word[:n]}" for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


@lru_cache(maxsize=1)
def automaton(terms: tuple[tuple[str, float], ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(term, (len(term), weight))
    found.make_automaton()
    return found


def measures(text: str, terms: tuple[tuple[str, float], ...]) -> tuple[float, float]:
    """The weight of the lexicon's words in ``text``: for each 100 characters, and in all (both damped).

    Exceptions weigh nothing, and neither do terms within them.
    """
    if not terms:
        return 0.0, 0.0
    form = folded(text)
    found, harmless = {}, set()
    for end, (length, weight) in automaton(terms).iter(form):
        if weight:
            found[end - length + 1] = weight
        else:
            harmless.update(range(end - length + 1, end))
    total = sum(weight for begin, weight in found.items() if begin not in harmless)
    return math.log1p(100 * total / len(form)), math.log1p(total)


def _evidence(toxic: float, clean: float, share: float) -> float:
    """How much likelier the counts are at their own rate of toxic documents than at the overall ``share``."""
    rate = toxic / (toxic + clean)
    return sum(n * math.log(p / q) for n, p, q in ((toxic, rate, share), (clean, 1 - rate, 1 - share)) if n)


def _count(frames: Iterator[pd.DataFrame], only: set[str] | None) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean documents of this task each word beginning stands."""
    counts = Counter(), Counter()
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            if only is not None or toxic:
                terms = beginnings(folded(text))
                counts[not toxic].update(terms if only is None else terms & only)
    terms = list(counts[0].keys() | counts[1].keys())
    if terms:
        yield pd.DataFrame({"term": terms, "toxic": [counts[0][t] for t in terms], "clean": [counts[1][t] for t in terms]})


def _harmless(frames: Iterator[pd.DataFrame], terms: set[str]) -> Iterator[pd.DataFrame]:
    """Whole words that begin like a term, and the phrases of two and three words around them, with the toxic and clean documents they stand in."""
    counts = Counter(), Counter()
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            words, found = folded(text).split(), set()
            like = {word for word in set(words) if not terms.isdisjoint(beginnings(word))}
            for i in (i for i, word in enumerate(words) if word in like) if like else ():
                spans = ((b, b + n) for n in (1, 2, 3) for b in range(max(i - n + 1, 0), min(i, len(words) - n) + 1))
                found.update(f" {' '.join(words[b:e])} " for b, e in spans)
            counts[not toxic].update(found)
    words = list(counts[1])
    if words:
        yield pd.DataFrame({"term": words, "toxic": [counts[0][w] for w in words], "clean": [counts[1][w] for w in words]})


def once(labelled: DataFrame) -> DataFrame:
    """One row for each group of equal or near-equal texts with the same label.

    The rows have an ``id`` and must be bounded in number: a signature of 140 bytes for each comes to the driver.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            signatures = [signature(shingles) for shingles in shingle_sets(pa.array(frame["text"], pa.string()))]
            yield pd.DataFrame({"id": frame["id"], "toxic": frame["toxic"], "signature": signatures})

    rows = labelled.mapInPandas(sign, "id long, toxic long, signature binary").toPandas().sort_values(["toxic", "signature", "id"])
    copies = []
    for _, group in rows.groupby("toxic"):
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), HASHES)
        copy = np.zeros(len(group), bool)
        for begin in range(0, HASHES, BAND_ROWS):
            # Each text is compared with the first that shares the band.
            _, first, of = np.unique(signatures[:, begin : begin + BAND_ROWS], axis=0, return_index=True, return_inverse=True)
            leader = first[of.ravel()]
            copy |= (leader < np.arange(len(group))) & ((signatures == signatures[leader]).mean(axis=1) >= ALIKE)
        copies += group["id"][copy].tolist()
    if not copies:
        return labelled
    known = labelled.sparkSession.createDataFrame([(i,) for i in copies], "copy long")
    return labelled.join(F.broadcast(known), F.col("id") == F.col("copy"), "left_anti")


def learn(labelled: DataFrame) -> tuple[tuple[tuple[str, float], ...], np.ndarray]:
    """The weighted terms and the coefficients of the score, from rows ``text, toxic`` (0 or 1).

    The rows must be bounded in number: the counts of the terms that stand in three toxic texts
    or more, and two measures for each row, come to the driver.
    """
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return (), np.array([0.0, 0.0, -20.0 if clean else 0.0])
    share, schema = toxic / (toxic + clean), "term string, toxic long, clean long"
    total = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    seen = labelled.mapInPandas(lambda frames: _count(frames, None), schema).groupBy("term").agg(*total)
    frequent = {row.term for row in seen.where("toxic >= 3").select("term").collect()}
    rows = labelled.mapInPandas(lambda frames: _count(frames, frequent), schema).groupBy("term").agg(*total).collect()
    evidence = {r.term: _evidence(r.toxic, r.clean, share) for r in rows if r.toxic / toxic > r.clean / clean}
    # A term must be more telling than the best of so many would be by chance.
    least = math.log(max(len(rows), 1)) + 2
    telling = {r.term: r for r in rows if evidence.get(r.term, 0) > least}
    weights: dict[str, float] = {}
    for term, row in sorted(telling.items(), key=lambda item: (-evidence[item[0]], -len(item[0]), item[0])):
        if not any(term.startswith(known) or known.startswith(term) for known in weights):
            odds = (row.toxic + 0.5) / (toxic + 1) * (clean + 1) / (row.clean + 0.5)
            weights[term] = max(math.log(odds), 0.0)
    kept = set(weights)
    words = labelled.mapInPandas(lambda frames: _harmless(frames, kept), schema).groupBy("term").agg(*total)
    exceptions = words.where((F.col("clean") >= 3) & (F.col("toxic") * clean <= F.col("clean") * toxic)).collect()
    terms = tuple(sorted((weights | {row.term: 0.0 for row in exceptions}).items()))

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            got = [measures(text, terms) for text in frame["text"]]
            yield pd.DataFrame(got, columns=["dense", "total"]).assign(toxic=frame["toxic"].to_numpy())

    known = labelled.mapInPandas(measured, "dense double, total double, toxic long").toPandas().sort_values(["dense", "total", "toxic"])
    return terms, logistic(known[["dense", "total"]].to_numpy(), known["toxic"].to_numpy())


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients, the constant last, of a logistic regression fitted by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    coefficients = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ coefficients
        coefficients += np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, slope)
    return coefficients


def toxicity_score(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
    """A function from a text column to its score, learned from the documents that ``labels`` marks.

    ``labels`` has the ids and ``toxic``; labels that are null or have no document teach nothing.
    """
    chosen = labels.where("toxic IS NOT NULL").select(F.col(id_column).alias("labelled"), F.col("toxic").cast("long").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(LEARN_FROM)
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    # The labels are few by the limit above.
    labelled = rows.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("text", "toxic")
    labelled = stored(labelled.withColumn("id", F.monotonically_increasing_id()))
    terms, coefficients = learn(stored(once(labelled)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.array([(*measures(text, terms), 1.0) for text in texts]).reshape(-1, 3)
        return pd.Series(1 / (1 + np.exp(-np.clip(found @ coefficients, -30, 30))))

    return lambda column: score(whole_text(column))


def is_held_out(id_column: str = "doc_id"):
    """Whether a document is kept out of learning, so that scores can be judged on it: one in three, by id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; documents kept out of learning are marked ``held_out``.

    Empty and null texts get the score of a text without any word of the lexicon.
    """
    docs = table(spark, folder, "documents")
    score = toxicity_score(docs, table(spark, folder, "labels").where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic, learned from those of ``docs`` that ``labels`` marks."""
    score = toxicity_score(docs, labels.where(~is_held_out()))
    return docs.where(score("text") < THRESHOLD)
