"""Packing tokenised documents into fixed windows by minimum bin slack.

A document longer than a window first fills whole windows. What remains of each document
waits in a pool, from which a subset-sum over the waiting lengths picks the pieces that fill
the next window closest to its capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table, whole_text
from fleetscope.llm.tokens import json_tokenizer, vocabulary_folder

WINDOW = 2048

#: Pieces that wait in a task at most before windows are filled, and how many are left for the next ones to choose from.
POOL, LEFT = 4096, 1024

ID_BYTES = 4


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum is closest below or at ``capacity``.

    Bit s of ``reached`` says that some choice sums to s. The choice is traced back through
    the sums that were reachable before each step.
    """
    reached, steps = 1, []
    within = (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length], capacity // length), 1
        while left:
            lot = min(lot, left)
            steps.append((length, lot, reached))
            reached |= reached << length * lot & within
            left, lot = left - lot, 2 * lot
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += lot
            total -= length * lot
    return dict(chosen)


class Packer:
    """Packs pieces ``(document, start, ids, doc_tokens)`` in the order they come."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, ids, tokens in pieces:
            length = len(ids) // ID_BYTES
            yield document, start, length, ids, tokens, self.sequence, offset
            offset += length
        self.sequence += 1

    def _wait(self, piece: tuple) -> None:
        self.pool[len(piece[2]) // ID_BYTES].append(piece)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def _cut(self, length: int) -> tuple:
        """The first ``length`` tokens of a longest waiting piece; the rest of it waits on."""
        document, start, ids, tokens = self._take(max(self.pool))
        if len(ids) > length * ID_BYTES:
            self._wait((document, start + length, ids[length * ID_BYTES :], tokens))
        return document, start, ids[: length * ID_BYTES], tokens

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        size, tokens = self.window * ID_BYTES, len(ids) // ID_BYTES
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield from self._emit([(document, at // ID_BYTES, ids[at : at + size], tokens)])
        if whole < len(ids):
            self._wait((document, whole // ID_BYTES, ids[whole:], tokens))
        if self.waiting >= POOL:
            while self.waiting > LEFT:
                yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        """Fill a window around a longest piece; where no choice fits exactly, a further piece is cut."""
        pieces = [self._take(max(self.pool))]
        room = self.window - len(pieces[0][2]) // ID_BYTES
        chosen = closest_fill({length: len(waiting) for length, waiting in self.pool.items()}, room)
        for length, n in chosen.items():
            pieces += [self._take(length) for _ in range(n)]
            room -= length * n
        if room and self.waiting:
            pieces.append(self._cut(room))
        yield from self._emit(pieces)

    def finish(self) -> Iterator[tuple]:
        """Empty the pool. The last tokens, too few for a window, go to sequences of powers of two."""
        total = sum(length * len(waiting) for length, waiting in self.pool.items())
        while total >= self.window:
            yield from self._fill()
            total -= self.window
        while total:
            size = 1 << total.bit_length() - 1
            total -= size
            pieces = []
            while size:
                pieces.append(self._cut(min(size, max(self.pool))))
                size -= len(pieces[-1][2]) // ID_BYTES
            yield from self._emit(pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer: Callable[[], Callable[[list[str]], Iterator[bytes]]],
    end_id: int,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``window`` tokens.

    ``tokenizer`` builds, in each task, the function from texts to their ids as little-endian
    unsigned 32-bit integers. Returns one row per piece: the document's id, ``start`` (its
    tokens before this piece), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each task packs its own rows as they stream past, so nothing
    is shuffled. Every sequence is full, but for the last few of a task, whose sizes are
    powers of two and need no padding either. Null texts count as empty and give one token.
    Rows that repeat are packed each time; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer()
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        id_type, out = pa.null(), []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for given in batches:
            id_type = given.schema.field("id").type
            texts = given.column("text").to_pylist()
            for document, ids in zip(given.column("id").to_pylist(), encode(texts), strict=True):
                out += packer.add(document, ids + end)
                if len(out) >= POOL:
                    yield batch()
        out += packer.finish()
        if out:
            yield batch()

    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as training sequences of 2048 tokens, each piece with the checksum of its ids."""
    pieces = packed_pieces(table(spark, folder, "documents"), tokenizer_folder)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``docs`` packed by the 50k byte-level vocabulary, with id 1 after each document.

    ``ids`` holds the tokens of each piece as little-endian unsigned 32-bit integers (see ``pack_documents``).
    """
    path = f"{tokenizer_folder or vocabulary_folder()}/byte_bpe_50k.json"
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return pack_documents(docs, lambda: json_tokenizer(definition.value), end_id=1)
