"""Documents rearranged for learning to fill in a missing middle.

A text is cut between units: runs of ASCII letters, and single characters of any other kind.
The cuts are found in the UTF-8 bytes, eight at a time: a text is read as 64-bit words, in
which arithmetic on whole words marks the bytes that end a unit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table, whole_text

# What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Of a hundred texts, those that stay as they are, and of the others those whose suffix comes first.
PLAIN, SUFFIX_FIRST = 10, 20

EACH = np.uint64(0x0101010101010101)
TOP = EACH * np.uint64(0x80)


def letters(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is an ASCII letter."""
    low = (words | EACH * np.uint64(0x20)) & ~TOP
    from_a, above_z = low + EACH * np.uint64(0x80 - ord("a")), low + EACH * np.uint64(0x7F - ord("z"))
    return from_a & ~above_z & ~words & TOP


def unit_ends(data: bytes) -> np.ndarray:
    """``data`` as little-endian words, in which the top bit of each byte that ends a unit is set."""
    words = np.frombuffer(data + bytes(8 - len(data) % 8), "<u8")
    letter, further = letters(words), words & ~(words << np.uint64(1)) & TOP

    def following(marks: np.ndarray) -> np.ndarray:
        return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)

    ends = TOP & ~following(further) & ~(letter & following(letter))
    ends[-1] &= np.uint64((1 << 8 * (len(data) % 8)) - 1)
    return ends


def after_unit(ends: np.ndarray, counted: np.ndarray, number: int) -> int:
    """The bytes up to the end of unit ``number``, from 1; ``counted`` sums up the ends word by word."""
    if not number:
        return 0
    at = int(np.searchsorted(counted, number))
    word = int(ends[at])
    for _ in range(number - (int(counted[at - 1]) if at else 0) - 1):
        word &= word - 1
    return 8 * at + (word & -word).bit_length() // 8


def rearranged(text: str, name: str, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the text in that form."""
    data = text.encode()
    ends = unit_ends(data)
    counted = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    units = int(counted[-1])
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    one, other, plain, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    if not text or plain % 100 >= 100 - PLAIN or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    begin, end = (after_unit(ends, counted, cut) for cut in sorted((one % (units + 1), other % (units + 1))))
    prefix, middle, suffix = data[:begin].decode(), data[begin:end].decode(), data[end:].decode()
    if order % 100 < SUFFIX_FIRST:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return units, form, len(prefix), len(middle), out


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Rearrange each text of ``docs`` so that its middle comes last.

    Adds ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars``, and puts the
    text in its new form into ``output``. The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain``: as it was, which holds for one text in ten, for empty ones, and
    for those that contain a mark themselves. Cuts and form depend on the seed and the id alone,
    so a rerun gives the same. Null texts count as empty, a null id as an empty name. Repeated
    rows come out alike, an empty table gives none, and all other columns stay, but for any
    under these five names.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def change(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
        for names, texts in batches:
            rows = pd.DataFrame([rearranged(text, name, seed) for name, text in zip(names, texts, strict=True)], columns=columns)
            yield rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    changed = docs.withColumn("_changed", change(name, whole_text(text_column)))
    return changed.withColumns({c: F.col("_changed")[c] for c in ("n", "form", "prefix_chars", "middle_chars", "output")}).drop("_changed")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        one = F.substring_index(F.substring(output, len(first) + 1, F.length(output)), second, 1)
        rest = F.substring(output, F.length(one) + len(first + second) + 1, F.length(output))
        other = F.substring_index(rest, MIDDLE, 1)
        return one, other, F.substring(rest, F.length(other) + len(MIDDLE) + 1, F.length(output))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", psm).when(form == "spm", F.concat(prefix, middle, suffix)).otherwise(output)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their middle last: form and lengths, and checksums of the new text and of the one rebuilt from it."""
    changed = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return changed.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
