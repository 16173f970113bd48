"""Exact deduplication that moves only compressed fingerprints until copies are suspected.

Every partition of the input is a sender. It sends each owner (a range of the 64-bit
fingerprint space) its sorted fingerprints, Golomb-coded, and gets back a bitmap that says
which of them occur more than once anywhere. A bitmap of bounded size then tells every task which
texts may have such a fingerprint; only these are shuffled and compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import join_groups, stored, table, whole_text

#: Fingerprints that one owner compares, about.
PER_OWNER = 1 << 20

#: The bitmap of suspects has so many words of 64 bits (as a power of two), at most, and takes some
#: 64 MB in an executor. Beyond some ten million suspects, more and more texts without copies pass it
#: and are shuffled too; the result stays the same.
WORD_BITS = 20

CODED = "sender int, owner long, n long, width int, quotients binary, remainders binary, repeated binary"


def one_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space."""
    for mark in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending uint64 ``values``: remainder width, unary quotients of the gaps, their remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(int(gaps.mean()).bit_length() - 1, 0)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    quotients = np.zeros(ends[-1], np.uint8)
    quotients[ends - 1] = 1
    bits = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return width, np.packbits(quotients).tobytes(), np.packbits(bits[:, 64 - width :]).tobytes()


def golomb_decode(n: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` values that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    high = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.zeros((n, 64), np.uint8)
    if width:
        bits[:, 64 - width :] = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * width).reshape(n, width)
    low = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum(high + low, dtype=np.uint64)


def _owned(values: np.ndarray, owner_bits: int) -> Iterator[tuple[int, slice]]:
    """The owners of ascending ``values``, each with the slice that it owns."""
    owners = (values >> np.uint64(64 - owner_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    for begin, end in zip(starts, [*starts[1:], len(owners)], strict=True):
        yield int(owners[begin]), slice(begin, end)


def _send(frames: Iterator[pd.DataFrame], owner_bits: int) -> Iterator[pd.DataFrame]:
    got = [frame for frame in frames if len(frame)]
    if not got:
        return
    prints = np.concatenate([frame["print"].to_numpy() for frame in got]).view(np.uint64)
    values, counts = np.unique(prints, return_counts=True)
    rows = []
    for owner, part in _owned(values, owner_bits):
        base = np.uint64(owner) << np.uint64(64 - owner_bits)
        width, quotients, remainders = golomb_encode(values[part] - base)
        repeated = np.packbits(counts[part] > 1).tobytes()
        rows.append((int(got[0]["sender"].iloc[0]), owner, part.stop - part.start, width, quotients, remainders, repeated))
    yield pd.DataFrame(rows, columns=["sender", "owner", "n", "width", "quotients", "remainders", "repeated"])


def _answer(coded: pd.DataFrame) -> pd.DataFrame:
    """For one owner: which fingerprints of each sender occur more than once in all."""
    values = [golomb_decode(*row) for row in coded[["n", "width", "quotients", "remainders"]].itertuples(index=False)]
    local = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(coded["repeated"], coded["n"], strict=True)]
    _, place, senders = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    copied = (senders > 1) | (np.bincount(place, np.concatenate(local)) > 0)
    cuts = np.cumsum(coded["n"].to_numpy())[:-1]
    answers = [np.packbits(part).tobytes() for part in np.split(copied[place], cuts)]
    return pd.DataFrame({"sender": coded["sender"], "owner": coded["owner"], "answer": answers})


def _suspects(sent: pa.Table, answers: pa.Table, owner_bits: int) -> pa.Table:
    """The fingerprints of one sender that have their bits set in the owners' answers."""
    prints = sent["print"].to_numpy().view(np.uint64)
    values, place = np.unique(prints, return_inverse=True)
    bitmaps = dict(zip(answers["owner"].to_pylist(), answers["answer"].to_pylist(), strict=True))
    copied = np.zeros(len(values), bool)
    for owner, part in _owned(values, owner_bits):
        copied[part] = np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8), count=part.stop - part.start)
    return pa.table({"print": values[copied].view(np.int64)})


def may_be_copies(rows: DataFrame, prints: DataFrame) -> DataFrame:
    """The ``rows (id, text)`` whose text has one of the fingerprints ``prints (print)``, and few others."""
    word = F.shiftrightunsigned("print", 64 - WORD_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {58 - WORD_BITS}) & 63 AS int))")
    bitmap = prints.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    hashed = rows.withColumn("print", F.xxhash64("text")).withColumn("at", word).withColumn("bit", bit)
    # The number of words bounds the bitmap, however many suspects there are.
    is_set = (F.col("at") == F.col("word")) & (F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return hashed.join(F.broadcast(bitmap), is_set, "left_semi").select("id", "text")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose texts are equal up to runs of ASCII white space.

    Returns one row per input row: the id under its own name, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null texts
    count as empty, and empty texts are equal. Rows that repeat an id with the same text are
    all kept if that id is. A null id is never the smallest unless its group has no other.
    Other columns are not read.
    """
    text = one_spaced(whole_text(text_column))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    prints = stored(
        rows.select("id", F.sha2("text", 256).alias("sha"), F.xxhash64("text").alias("print"), F.spark_partition_id().alias("sender"))
    )
    spark = docs.sparkSession
    owners = max(prints.count() / PER_OWNER, int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    bits = math.ceil(math.log2(owners))

    coded = prints.select("sender", "print").mapInPandas(lambda frames: _send(frames, bits), CODED)
    answers = coded.groupBy("owner").applyInPandas(_answer, "sender int, owner long, answer binary")
    suspects = (
        prints.select("print", "sender")
        .groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(lambda sent, got: _suspects(sent, got, bits), "print long")
    )

    # Grouping by the text itself is the byte comparison; each task first merges its own copies.
    groups = (
        may_be_copies(rows, suspects)
        .groupBy("text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("sha"), "keep_id", "group_size")
    )
    found = join_groups(prints.select("id", "sha"), stored(groups), "sha", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that ``duplicate_groups`` does not keep; all columns stay as they are.

    Where rows of different texts share an id, each text is kept or dropped for itself.
    """
    groups = duplicate_groups(docs, id_column, text_column).where("NOT kept")
    gone = groups.select(F.col(id_column).alias("dropped"), "text_sha256").alias("gone")
    same_id = F.col(f"docs.{id_column}").eqNullSafe(F.col("gone.dropped"))
    sha = F.sha2(one_spaced(whole_text(f"docs.{text_column}")), 256)
    return docs.alias("docs").join(gone, same_id & (sha == F.col("gone.text_sha256")), "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return duplicate_groups(table(spark, folder, "documents"))
