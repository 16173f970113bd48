"""Document fingerprints from Lempel-Ziv phrases.

A document is parsed into the phrases a Lempel-Ziv compressor would add to its dictionary.
The smallest hashes of the phrase set are its signature; signatures agree as far as one text
helps to compress the other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import block_starts, range_of, table, whole_text

#: Hashes in a signature.
SIGNATURE = 128

#: Documents in a block, and the most blocks that are made of a table.
BLOCK, BLOCKS = 4096, 1 << 16


COLUMNS = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def parse(text: str, begin: int, end: int, known: set[str]) -> tuple[list[str], int]:
    """The phrases of ``text[begin:end]`` that aren't in ``known``, which gets them too, and where the open one starts."""
    phrases, phrase = [], ""
    for character in text[begin:end]:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            phrases.append(phrase)
            phrase = ""
    return phrases, end - len(phrase)


def hashed(phrases: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(phrases, object), categorize=False) if phrases else np.empty(0, np.uint64)


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The signature of a phrase set: its smallest hashes, ascending."""
    if len(hashes) > SIGNATURE:
        hashes = np.partition(hashes, SIGNATURE)[:SIGNATURE]
    return np.unique(hashes)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of phrases that two documents have in common; two empty ones are alike."""
    union = smallest(np.concatenate([one, other]))
    if not len(union):
        return 1.0
    return float((np.isin(union, one) & np.isin(union, other)).mean())


def printed(signature: np.ndarray) -> str:
    return base64.b64encode(signature.astype("<u8").tobytes()).decode()


def fingerprint(text: str) -> np.ndarray:
    phrases, rest = parse(text, 0, len(text), set())
    return smallest(hashed(phrases + [text[rest:]] * (rest < len(text))))


def fingerprint_with_edit(text: str, following: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Signatures of ``text`` and of its edited form, and that form.

    The edit puts the beginning of ``following`` in place of the last quarter. What both
    forms begin with is parsed once.
    """
    cut = len(text) - len(text) // 4
    edited = text[:cut] + following[: len(text) // 4]
    known: set[str] = set()
    phrases, rest = parse(text, 0, cut, known)
    shared, signatures = hashed(phrases), []
    for form, dictionary in ((text, set(known)), (edited, known)):
        phrases, last = parse(form, rest, len(form), dictionary)
        signatures.append(smallest(np.concatenate([shared, hashed(phrases + [form[last:]] * (last < len(form)))])))
    return signatures[0], signatures[1], edited


def with_next(docs: DataFrame, size: int = BLOCK) -> DataFrame:
    """``docs`` (id, text) in blocks by id, each sorted and followed by the first row of the next block.

    That row is marked ``ahead``; after the last block comes the first row of all. Blocks are
    dealt by ids that occur, so none is empty and no task sees more than its block.
    """
    starts = block_starts(docs, size, BLOCKS) or [None]
    kind = docs.schema["id"].dataType.simpleString()
    firsts = F.lit(starts).cast(f"array<{kind}>")
    block = range_of(F.col("id"), firsts, len(starts))
    own = F.struct(F.col("block"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(F.col("block") - 1, F.lit(len(starts))).alias("block"), F.lit(True).alias("ahead"))
    is_first = F.get(firsts, F.col("block")).eqNullSafe(F.col("id"))
    return (
        docs.withColumn("block", block)
        .select("id", "text", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))).alias("to"))
        .select("id", "text", "to.*")
        .repartitionById(len(starts), F.col("block"))
        .sortWithinPartitions("ahead", "id", "text")
    )


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text, an edited form of it, and compare it with the next document.

    In the edited form the last quarter of the characters gives way to the beginning of the
    next document by id; after the last document comes the first. Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (the signatures in base 64),
    and the likeness, from 0 to 1, of the document's signature to that of its edited form
    (``near_edited``) and of the next document (``near_next``). Null texts count as empty.
    Rows that repeat an id follow each other by text; a null id comes before all others. A
    single document is its own next one. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list | None = None  # a finished row, but for the next document's signature
        before: tuple | None = None
        for frame in frames:
            out = []
            for i, text, ahead in zip(frame["id"], frame["text"], frame["ahead"], strict=True):
                if before is not None:
                    own, edited, form = fingerprint_with_edit(before[1], text)
                    if waiting:
                        out.append((*waiting[:-1], likeness(waiting[-1], own)))
                    digest = hashlib.sha256(form.encode()).hexdigest()
                    waiting = [before[0], len(before[1]), digest, printed(own), printed(edited), likeness(own, edited), own]
                before = (i, text)
                if ahead:
                    out.append((*waiting[:-1], likeness(waiting[-1], fingerprint(text))))
                    break
            yield pd.DataFrame(out, columns=COLUMNS)
            if len(frame) and ahead:
                return

    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_next(rows).mapInPandas(stream, schema).withColumnRenamed("id", id_column)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of all documents, with how near each is to an edited copy and to its neighbour."""
    return fingerprints(table(spark, folder, "documents"))
