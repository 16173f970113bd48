"""Byte-level BPE through a SentencePiece model written straight from a vocabulary of ranks.

SentencePiece merges the neighbours whose joined piece scores highest. With bytes mapped to
printable characters and each piece scored by its negative rank, these are the merges of the
byte-level vocabulary.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table, whole_text
from fleetscope.llm.tokens import PieceIds, byte_characters, vocabulary_folder

# Values that the model format fixes: field numbers with their wire types, model and piece kinds.
VARINT, FIXED32, BYTES = 0, 5, 2
BPE_MODEL, UNKNOWN_PIECE = 2, 2


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | BYTES) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | FIXED32) + struct.pack("<f", value)
    return _varint(number << 3 | VARINT) + _varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model in which piece i is the vocabulary's token of rank i.

    Ranks must run from 0 without a gap. The unknown piece, which the format asks for, comes
    last. Normalisation is the identity, and white space has no special part.
    """
    characters = byte_characters()
    pieces = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if rank != len(pieces):
            raise ValueError(f"no token has rank {len(pieces)}")
        name = "".join(characters[byte] for byte in token).encode()
        pieces.append(_field(1, _field(1, name) + _field(2, -float(rank))))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN_PIECE))
    trainer = _field(2, _field(3, BPE_MODEL) + _field(4, len(pieces) + 1) + _field(40, len(pieces)))
    # The switches: no leading space, extra white space stays, spaces aren't escaped.
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join([*pieces, unknown, trainer, normalizer])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def worker_bpe(model: bytes) -> ByteBpe:
    """One per Python worker, so that later tasks find the pre-tokens of earlier ones."""
    return ByteBpe(model)


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes, by a model of ``sentencepiece_model``."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        characters = byte_characters()
        to_byte = {character: byte for byte, character in enumerate(characters)}
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1)]
        self.tokens = [bytes(to_byte[c] for c in name) for name in names]
        self.pieces = PieceIds(self._merge)
        # A pre-token that is a token itself is that token, also where merges would not lead to it.
        self.whole = {name: i for i, name in enumerate(names)}

    def _merge(self, names: list[str]) -> list[list[int]]:
        merged = self.processor.encode(names, num_threads=1)
        return [[self.whole[name]] if name in self.whole else ids for name, ids in zip(names, merged, strict=True)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self.pieces.texts(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns the id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (bytes,
    those of the text). Null texts count as empty and have no ids; repeated rows are encoded
    each time; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(ranks))
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))

    @F.pandas_udf("ids binary, decoded binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = worker_bpe(model.value)
        for texts in batches:
            ids = list(bpe.encode(texts))
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    return rows.select(F.col("id").alias(id_column), coded("text").alias("coded")).select(id_column, "coded.*")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    ranks = read_ranks(f"{tokenizer_folder or vocabulary_folder()}/byte_bpe_50k.tiktoken")
    coded = encode_and_decode(table(spark, folder, "documents"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
