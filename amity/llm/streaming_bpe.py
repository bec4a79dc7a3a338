"""Byte-pair encoding and decoding as streams, with bounded memory.

Byte-pair encoding merges neighbours in the order of a merge list, so a later
character can change earlier tokens, but only within a distance that follows from
the merge list. ``sufficient_lookahead`` computes that distance. The encoder keeps
the characters it has not settled, and gives out a token as soon as no later
character can change it. A word without an end thus takes no more memory than a
short one.

``read_tokenizer`` supports tokenizer files of this kind: text composed (NFC), runs
of white space as one space, lower case; split into contractions, runs of letters,
single digits and runs of signs; byte-level letters; an ending on each word's last.

Null texts are empty texts, and an empty text has no ids and decodes to an empty
text. Each document is encoded by itself, so repeated rows and ids stay as they are.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from amity.llm.piece_encoder import WHITE_SPACE, Remembered, byte_letters
from amity.llm.saved import in_short_batches
from amity.llm.word_arrays import cut_before_spaces, distinct_parts, group_bounds, text_blocks

#: Bytes of text that are cut and looked up at a time.
BLOCK_BYTES = 2 << 20

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^W\p{L}\p{N}]+".replace("W", WHITE_SPACE))
_LETTERS = dict(enumerate(byte_letters()))


class Merges(NamedTuple):
    """A merge list: the rank of each pair, the mark on a word's last symbol, and the lookahead."""

    ranks: dict[tuple[str, str], int]
    ending: str
    lookahead: int


def sufficient_lookahead(pairs: Iterable[tuple[str, str]], ending: str = "") -> int:
    """Characters beyond a token's end after which nothing can change the token any more.

    Whether the pair (a, b) is merged at some place depends on text to its right
    only if b was taken by an earlier merge (b, c), or a or b were not formed
    because of text to their right. Following these dependences in merge order
    gives, for each merge, how far right of its end a cause can lie. A merge that
    could cross the token's end reaches at most one token further.
    """
    size = lambda token: len(token.removesuffix(ending)) if ending else len(token)
    formed: dict[str, int] = {}  # token: reach beyond its end of what decides whether it is formed
    taken: dict[str, int] = {}  # token: reach beyond its end of what decides whether an earlier merge takes it
    furthest = longest = 0
    for a, b in pairs:
        reach = max(formed.get(b, 0), formed.get(a, 0) - size(b), taken.get(b, 0), 0)
        formed[a + b] = max(formed.get(a + b, 0), reach)
        taken[a] = max(taken.get(a, 0), size(b) + reach)
        furthest, longest = max(furthest, reach), max(longest, size(a + b))
    return furthest + longest


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge neighbours in the order of the merge list, the leftmost first, until none is listed."""
    symbols, unlisted = list(symbols), 1 << 60
    found = [ranks.get(pair, unlisted) for pair in zip(symbols, symbols[1:], strict=False)]
    while found and (best := min(found)) < unlisted:
        at = found.index(best)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        # Only the pairs beside the merged symbols have changed.
        del found[at]
        if at:
            found[at - 1] = ranks.get((symbols[at - 1], symbols[at]), unlisted)
        if at < len(found):
            found[at] = ranks.get((symbols[at], symbols[at + 1]), unlisted)
    return symbols


class StreamingEncoder:
    """Encodes one word, fed in parts of any size."""

    def __init__(self, merges: Merges) -> None:
        self._merges, self._kept = merges, ""

    def feed(self, letters: str) -> Iterator[str]:
        """Take more byte-level letters; yields the tokens that are settled."""
        step = self._merges.lookahead + 1
        for at in range(0, len(letters), step):
            self._kept += letters[at : at + step]
            if len(self._kept) > 2 * step:
                yield from self._settled()

    def _settled(self) -> Iterator[str]:
        # The last letter will carry the word's ending if nothing follows, so it isn't known yet.
        known, done = self._kept[:-1], 0
        for token in merge(list(known), self._merges.ranks):
            if done + len(token) + self._merges.lookahead > len(known):
                break
            done += len(token)
            yield token
        self._kept = self._kept[done:]

    def finish(self) -> Iterator[str]:
        """The word is over; yields its last tokens."""
        if self._kept:
            yield from merge([*self._kept[:-1], self._kept[-1] + self._merges.ending], self._merges.ranks)
        self._kept = ""


class StreamingDecoder:
    """Turns ids into text, fed in parts of any size.

    With ``letters`` (a byte-level decoder), bytes become characters as soon as they
    are complete, and broken ones U+FFFD; a word's ending becomes a space. Without,
    tokens are written out with one space between them, as tokenizers without a
    decoder do.
    """

    def __init__(self, tokens: list[str], letters: bool, ending: str = "") -> None:
        self._tokens, self._ending, self._begun = tokens, ending, False
        self._bytes = {letter: byte for byte, letter in _LETTERS.items()} if letters else None
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace") if letters else None

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these ids complete."""
        tokens = [self._tokens[i] for i in ids]
        if self._bytes is None:
            text = (" " if self._begun and tokens else "") + " ".join(tokens)
            self._begun |= bool(tokens)
            return text
        text = ""
        for token in tokens:
            word = token.removesuffix(self._ending) if self._ending else token
            text += self._utf8.decode(bytes(self._bytes[c] for c in word)) + " " * (word != token)
        return text

    def finish(self) -> str:
        """What is left of an incomplete character."""
        return self._utf8.decode(b"", final=True) if self._utf8 else ""


class StreamingBpe:
    """A tokenizer file's encoding and decoding."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        pairs = [tuple(p.split(" ") if isinstance(p, str) else p) for p in model["merges"]]
        ending = model["end_of_word_suffix"] or ""
        self.merges = Merges({p: rank for rank, p in reversed(list(enumerate(pairs)))}, ending, sufficient_lookahead(pairs, ending))
        self.ids: dict[str, int] = dict(model["vocab"])
        self._added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._added)) + ")" if self._added else r"((?!))")
        self.tokens = [""] * (1 + max([*self.ids.values(), *self._added.values()]))
        for token, i in {**self.ids, **self._added}.items():
            self.tokens[i] = token
        self._letters = settings["decoder"] is not None
        self._words = Remembered(self._word)
        self.parts = Remembered(self._part)

    def _word(self, word: str) -> bytes:
        encoder = StreamingEncoder(self.merges)
        tokens = [*encoder.feed(word.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS)), *encoder.finish()]
        return array("I", [self.ids[token] for token in tokens]).tobytes()

    def _part(self, utf8: bytes) -> tuple[bytes, bytes]:
        found = []
        for k, text in enumerate(self._split.split(utf8.decode("utf-8", "replace"))):
            if k % 2:
                found.append(array("I", [self._added[text]]).tobytes())
            elif text:
                # Each character is lower-cased by itself, so a final sigma is one like any other.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                found.extend(map(self._words.__getitem__, _WORDS.findall(text)))
        ids = b"".join(found)
        return ids, self.decode(array("I", ids)).encode()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids."""
        decoder = StreamingDecoder(self.tokens, self._letters, self.merges.ending)
        return decoder.feed(ids) + decoder.finish()

    def encode(self, column: pa.Array) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and what they decode to."""
        between = b"" if self._letters else b" "
        for texts in text_blocks(column, BLOCK_BYTES):
            text, start, end = cut_before_spaces(texts)
            parts, index = distinct_parts(texts, start, end)
            values = [self.parts[part] for part in parts]
            bounds = group_bounds(text, len(texts.bounds) - 1).tolist()
            index = index.tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                pieces = [values[i] for i in index[a:b]]
                yield b"".join([p[0] for p in pieces]), between.join([p[1] for p in pieces if p[0]]).decode()


_read: dict[str, StreamingBpe] = {}


def read_tokenizer(tokenizer_file: str) -> StreamingBpe:
    """This process's encoder for a tokenizer file; later tasks of the process use it again."""
    if tokenizer_file not in _read:
        _read[tokenizer_file] = StreamingBpe(tokenizer_file)
    return _read[tokenizer_file]


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's ids and the text they decode to: doc_id, ids, decoded.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_tokenizer(tokenizer_file)
        for batch in batches:
            done, held = 0, []
            for ids_and_text in bpe.encode(batch.column(1)):
                held.append(ids_and_text)
                if len(held) == 500:
                    yield _batch(batch.column(0).slice(done, len(held)), held)
                    done, held = done + len(held), []
            yield _batch(batch.column(0).slice(done), held)

    return in_short_batches(docs.select("doc_id", "text")).mapInArrow(rows, "doc_id long, ids binary, decoded string")


def _batch(doc_ids: pa.Array, rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [doc_ids, pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.record_batch(columns, names=["doc_id", "ids", "decoded"])
