"""Encode texts with a byte-level tokenizer file, remembering the ids of parts seen before.

Before it merges bytes, such a tokenizer splits a text into pieces, and no piece
reaches from a character that is not white space into white space. So a text may
be cut in front of every run of white space and the ids of its parts joined. Most
parts occur again and again; each is encoded once and looked up after that.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from amity.llm.word_arrays import cut_before_spaces, distinct_parts, gather, group_bounds, text_blocks

#: Unicode's White_Space characters, which tokenizer patterns call \s.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Bytes of text that are cut and looked up at a time.
BLOCK_BYTES = 2 << 20

#: The pieces of byte-level tokenizers: contractions, letters, numbers and signs, each with one space before, and white space.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", WHITE_SPACE)
)

#: Parts, and pieces, remembered by one process at most, and characters of the longest that is; the rest is encoded again.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 60


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_LETTERS = dict(enumerate(byte_letters()))


class Remembered(dict):
    """A dictionary that computes what it lacks and starts afresh when it is full."""

    def __init__(self, compute) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Ids of texts as bytes of little-endian unsigned 32-bit integers, as the tokenizer's ``encode`` gives them."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._pieces = Remembered(self._piece_ids)
        self._parts = Remembered(self._part_ids)

    def _piece_ids(self, piece: str) -> bytes:
        letters = piece.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def _part_ids(self, utf8: bytes) -> bytes:
        part = utf8.decode("utf-8", "replace")
        if self._added.search(part):
            return array("I", self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self._pieces.__getitem__, _PIECES.findall(part)))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids of whole texts; a null is an empty text.

        Yields blocks of texts: the first one's row, all ids of the block, and
        where each text's ids begin and the last one's end.
        """
        for texts in text_blocks(column, BLOCK_BYTES):
            text, start, end = cut_before_spaces(texts)
            parts, index = distinct_parts(texts, start, end)
            ids = list(map(self._parts.__getitem__, parts))
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
            every = np.frombuffer(b"".join(ids), dtype="<u4")[gather(lengths, index)]
            ends = np.concatenate([[0], np.cumsum(lengths[index])])
            yield texts.first_row, every, ends[group_bounds(text, len(texts.bounds) - 1)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file; later tasks of the process use it again."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
