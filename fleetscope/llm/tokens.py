"""Token ids of whole texts by byte-level vocabularies."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import regex

#: How byte-level vocabularies of this family cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of pre-tokens that one worker remembers; beyond that it starts afresh.
REMEMBERED = 6_000_000

#: Characters of texts whose new pre-tokens are encoded in one call.
TOGETHER = 300_000


def vocabulary_folder() -> str:
    """The folder of public vocabulary files, from the environment variable ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it is visible in Latin-1, else from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds:
    """Ids of texts by way of their pre-tokens, each of which is encoded once and remembered.

    ``encode`` merges pre-tokens that are new, spelt in byte characters.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]):
        self.encode = encode
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.spelling = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text, worked out for some texts at a time."""
        group, characters = [], 0
        for text in texts:
            group.append(self.split(text))
            characters += len(text)
            if characters > TOGETHER:
                yield from self._ids(group)
                group, characters = [], 0
        yield from self._ids(group)

    def _ids(self, group: list[list[str]]) -> Iterator[bytes]:
        if self.characters > REMEMBERED:
            self.known, self.characters = {}, 0
        new = list(set().union(*group).difference(self.known))
        if new:
            self.characters += sum(map(len, new))
            names = [piece.encode().decode("latin-1").translate(self.spelling) for piece in new]
            self.known.update(zip(new, map(ids_to_bytes, self.encode(names)), strict=True))
        for pieces in group:
            yield b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def json_tokenizer(definition: str) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """Ids by the byte-level tokenizer that ``definition`` (the JSON file's text) describes.

    Its vocabulary must be in the order of its merges, so that the ids are ranks: by these
    tiktoken gets the same ids in less time. Texts that hold a special token, or a run of white
    space too long for tiktoken's matcher, go to the tokenizer itself.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    names = {name: i for name, i in tokenizer.get_vocab().items() if name not in special}
    ranks = {bytes(map(to_byte.__getitem__, name)): i for name, i in names.items()}
    ranked = Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> bytes:
        if not any(token in text for token in special):
            try:
                return ranked.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:
                pass
        return ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    return lambda texts: map(ids, texts)
