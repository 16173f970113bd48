"""Near-duplicate documents by Jaccard similarity of their five-word shingles.

Texts that are equal word by word are one candidate. Banded MinHash signatures nominate
pairs; a pair's hashes are then compared a few at a time, and it is dropped once the posterior
probability that it reaches the threshold is negligible. Pairs that survive are verified on
their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import sorted_groups, stored, table, whole_text
from fleetscope.operators.graph import components

SHINGLE = 5
THRESHOLD = 0.8

#: A pair at the threshold shares no band with probability (1 - 0.8^5)^28, or 1 in 70,000.
BANDS, BAND_ROWS = 28, 5
HASHES = BANDS * BAND_ROWS

#: Hashes compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 20, 1e-5

#: Members of a bucket that one task compares with as many others.
BLOCK = 512

#: Shingles that one verification holds, about.
VERIFY = 4_000_000

MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
OFFSETS = np.random.default_rng(8).integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct 64-bit shingle hashes of each text, ascending. A shorter text is one shingle."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    coded = words.flatten().dictionary_encode()
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False) if len(coded) else np.empty(0, np.uint64)
    hashes = known[coded.indices.to_numpy()] if len(coded) else known
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    for begin, end in zip([0, *ends], ends, strict=False):
        own = hashes[begin:end]
        if not len(own):
            yield own
            continue
        width = min(SHINGLE, len(own))
        mixed = np.zeros(len(own) - width + 1, np.uint64)
        for i in range(width):
            mixed = (mixed ^ own[i : len(own) - width + 1 + i]) * MIX
            mixed ^= mixed >> np.uint64(29)
        yield np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each of ``HASHES`` MinHash values."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 1024):
        least = np.minimum(least, (short[at : at + 1024, None] * MULTIPLIERS + OFFSETS).min(axis=0))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


@lru_cache(maxsize=1)
def least_matches() -> list[tuple[int, int]]:
    """After how many hashes a pair needs how many matches to stay.

    With a uniform prior on the similarity s, hashes match with probability s, or by chance
    when their bytes agree. The posterior of s at or above the threshold is summed on a grid.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match, out = grid + (1 - grid) / 256, []
    for n in range(STEP, HASHES + 1, STEP):
        for matches in range(n + 1):
            log = matches * np.log(match) + (n - matches) * np.log1p(-match + 1e-12)
            weight = np.exp(log - log.max())
            if weight[grid >= THRESHOLD].sum() >= TOLERANCE * weight.sum():
                break
        out.append((n, matches))
    return out


def surviving(left: np.ndarray, right: np.ndarray, band: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of signature rows that pass every step; each pair counts in the first band that it shares."""
    if same:
        one, other = np.triu_indices(len(left), 1)
    else:
        one, other = (x.ravel() for x in np.indices((len(left), len(right))))
    matches, done = np.zeros(len(one), np.int16), 0
    for upto, least in least_matches():
        equal = left[one, done:upto] == right[other, done:upto]
        matches += equal.sum(axis=1, dtype=np.int16)
        first = equal.reshape(len(one), STEP // BAND_ROWS, BAND_ROWS).all(axis=2)
        earlier = np.arange(done // BAND_ROWS, upto // BAND_ROWS) < band
        keep = (matches >= least) & ~first[:, earlier].any(axis=1)
        one, other, matches, done = one[keep], other[keep], matches[keep], upto
    return one, other


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Prune the pairs of each block of a bucket; the rest go out by jobs that fit in memory."""
    for group in sorted_groups(frames, ["bucket", "low", "high"]):
        band, low, high = int(group["band"].iloc[0]), int(group["low"].iloc[0]), int(group["high"].iloc[0])
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), HASHES)
        ids, sizes, blocks = (group[name].to_numpy() for name in ("text_id", "shingles", "block"))
        at = [np.flatnonzero(blocks == b) for b in (low, high)]
        one, other = surviving(signatures[at[0]], signatures[at[1]], band, low == high)
        one, other = at[0][one], at[1][other]
        rows, begin, held = [], 0, 0
        for i in range(1, len(one) + 1):
            held += sizes[other[i - 1]]
            if i == len(one) or held > VERIFY and one[i] != one[i - 1]:
                rows.append((ids[one[begin:i]].tolist(), ids[other[begin:i]].tolist()))
                begin, held = i, 0
        if rows:
            yield pd.DataFrame(rows, columns=["one", "other"])


def _verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact similarities of a job's pairs: links of each text, and the least text it is tied to in this job."""
    for job in sorted_groups(frames, ["job"]):
        texts = job[job["one"].isna()]
        pairs = job[job["one"].notna()].iloc[0]
        place = {i: k for k, i in enumerate(texts["text_id"])}
        sets = list(shingle_sets(pa.array(texts["text"], pa.string())))
        copies, sizes = texts["copies"].to_numpy(), np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        one = np.array([place[i] for i in pairs["one"]])
        other = np.array([place[i] for i in pairs["other"]])
        links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
        has = np.zeros(codes.max(initial=0) + 1, bool)

        def top(k: int, root: np.ndarray = root) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        cuts = np.flatnonzero(np.diff(one, prepend=-1))
        for begin, end in zip(cuts, [*cuts[1:], len(one)], strict=True):
            k, others = one[begin], other[begin:end]
            own = codes[starts[k] : starts[k] + sizes[k]]
            has[own] = True
            common = np.array([np.count_nonzero(has[codes[starts[o] : starts[o] + sizes[o]]]) for o in others])
            has[own] = False
            near = others[common >= THRESHOLD * (sizes[k] + sizes[others] - common) - 1e-9]
            links[k] += copies[near].sum()
            np.add.at(links, near, copies[k])
            for o in near:
                a, b = top(k), top(o)
                root[max(a, b)] = min(a, b)
        tied = np.flatnonzero(links)
        if len(tied):
            ids = texts["text_id"].to_numpy()
            yield pd.DataFrame({"text_id": ids[tied], "links": links[tied], "tie": [ids[top(k)] for k in tied]})


def worded(text: Column) -> Column:
    """A digest of the words of ``text``, which is the same for texts that are equal word by word; null if it has none."""
    words = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def text_classes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, words, class_id, links, class_size, stays`` of each distinct document: an id with the words of a text.

    Texts that share an id are documents of their own. In each class, the one with the least
    id, and of these the least digest, ``stays``.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            columns = [batch.column("id"), batch.column("words"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(signature, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "words", "shingles", "signature"])

    # Copies are signed too, which is cheaper than moving the texts to leave them out.
    id_type = rows.schema["id"].dataType.simpleString()
    signed = rows.withColumn("words", worded(F.col("text"))).mapInArrow(sign, f"id {id_type}, words string, shingles long, signature binary")
    known = stored(signed.distinct())
    unique = known.where("words IS NOT NULL").groupBy("words", "shingles", "signature").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = stored(unique.withColumn("text_id", F.monotonically_increasing_id()))
    signed, kind = firsts.select("text_id", "shingles", "signature"), "long"

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(b, F.substring("signature", b * BAND_ROWS + 1, F.lit(BAND_ROWS))).alias("bucket")),
    )
    members = signed.select("text_id", F.explode(bands).alias("in")).select("text_id", "in.*")
    shared = members.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    placed = (
        members.join(shared, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("text_id"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("text_id", "band", "bucket", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
        .join(signed, "text_id")
    )
    places = ["bucket", "low", "high"]
    pairs = f"array<{kind}>"
    jobs = stored(
        placed.repartition(*places)
        .sortWithinPartitions(*places, "text_id")
        .mapInPandas(_compare, f"one {pairs}, other {pairs}")
        .withColumn("job", F.monotonically_increasing_id())
    )

    asked = jobs.select("job", F.explode(F.array_distinct(F.concat("one", "other"))).alias("text_id"))
    asked = asked.join(firsts.select("text_id", "copies"), "text_id")
    needed = asked.select("text_id").distinct().join(firsts, "text_id").select(F.col("text_id").alias("need"), "first", F.col("words").alias("wanted"))
    # As this asks for both sides, words are worked out only where the ids agree.
    same_words = F.when(F.col("id").eqNullSafe(F.col("first")), worded(F.col("text"))) == F.col("wanted")
    texts = rows.join(needed, F.col("id").eqNullSafe(F.col("first")) & same_words).dropDuplicates(["need"])
    work = (
        asked.join(texts, F.col("text_id") == F.col("need"))
        .select("job", "text_id", "copies", "text", F.lit(None).cast(pairs).alias("one"), F.lit(None).cast(pairs).alias("other"))
        .unionByName(jobs, allowMissingColumns=True)
        .fillna(0, ["text_id", "copies"])
    )
    verified = work.repartition("job").sortWithinPartitions("job").mapInPandas(_verify, f"text_id {kind}, links long, tie {kind}")
    verified = stored(verified)

    links = verified.groupBy("text_id").agg(F.sum("links").alias("to_others"))
    classes = (
        firsts.join(links, "text_id", "left")
        .join(components(verified.select(F.col("text_id").alias("a"), F.col("tie").alias("b"))).withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("words", "copies", "first", F.coalesce("to_others", F.lit(0)).alias("to_others"), F.coalesce("component", "text_id").alias("class"))
    )
    sizes = classes.groupBy("class").agg(F.sum("copies").alias("class_size"), F.min(F.struct("first", "words")).alias("least"))
    found = known.select("id", "words").join(classes.join(sizes, "class"), "words", "left")
    return found.select(
        "id",
        "words",
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("least.first")).alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.col("to_others"), F.lit(0)).alias("links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("class").isNull() | F.struct("id", "words").eqNullSafe(F.struct("least.first", "least.words"))).alias("stays"),
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tie documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

    Returns one row per document: the id, ``class_id`` (the least id of all that are tied to
    it, directly or through others), ``links`` (how many other documents reach the threshold
    with it, word-for-word copies included) and ``class_size``. Words are parted by white
    space and compared in lower case. A text of fewer than five words is one shingle; empty
    and null texts are tied to nothing. Rows that repeat an id with the same words count as
    one document, texts that share an id as several. A null id names a class only if all of
    its ids are null. Other columns are not read.
    """
    return text_classes(docs, id_column, text_column).drop("words", "stays").withColumnRenamed("id", id_column)


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates, that of the least id; all columns stay as they are.

    Where rows of different texts share an id, each is kept or dropped for itself.
    """
    others = text_classes(docs, id_column, text_column).where("NOT stays").select(F.col("id").alias("dropped"), F.col("words").alias("gone"))
    same_id = F.col(f"docs.{id_column}").eqNullSafe(F.col("copies.dropped"))
    # Words are worked out only where the ids agree.
    same_words = F.when(same_id, worded(F.col(f"docs.{text_column}"))) == F.col("copies.gone")
    return docs.alias("docs").join(others.alias("copies"), same_id & same_words, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and its links."""
    return near_duplicates(table(spark, folder, "documents"))
