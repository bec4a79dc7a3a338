"""Remove passages that occur earlier in the corpus, found with automata of repeated phrases.

A window is 20 consecutive words. A word is removed if a window over it also starts
earlier: in a document with a smaller id, or further up in the same one.

1. From every window the phrase of six words with the smallest hash is noted; windows
   with equal words note the same one. Spark counts phrases and keeps those that recur.
2. The recurring phrases of a block of documents are compiled into an Aho-Corasick
   automaton, and the block is read through it to find each of their occurrences. An
   automaton thus holds what its own documents need, however large the corpus is.
3. Windows over such an occurrence are compared across the corpus by a 64-bit hash of
   their words, and each one but the first marks its words.

A text whose words all stand in an earlier document is recognized as a whole and not
searched. Null and empty texts have no words and keep none. Rows without a doc_id are
left as they are, and nothing is compared with them. Ids are expected to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from amity.llm.saved import in_short_batches, mark_if_small, save
from amity.llm.word_arrays import NOT_SPACE, Words, find_words, group_bounds, mix, run_hashes, sequence_hashes, text_blocks

WINDOW_WORDS = 20
PHRASE_WORDS = 6

_NOTED = "doc_id long, n_words long, key1 long, key2 long, phrases array<struct<phrase long, first_word int, again boolean>>"


def _noted_phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word and hash of the phrase with the smallest hash in each window, each phrase once."""
    start, hashes = run_hashes(words, PHRASE_WORDS)
    inside = WINDOW_WORDS - PHRASE_WORDS + 1
    if len(start) < inside:
        return start[:0], hashes[:0]
    runs = np.lib.stride_tricks.sliding_window_view(hashes, inside)
    best = np.arange(len(runs)) + runs.argmin(axis=1)
    whole = words.text[start[: len(runs)]] == words.text[start[inside - 1 :]]
    best = np.unique(best[whole])
    return start[best], hashes[best]


def _note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text its number of words, its identity, and its noted phrases."""
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            n = len(texts.bounds) - 1
            words = find_words(texts, NOT_SPACE)
            bounds = group_bounds(words.text, n)
            keys = [
                sequence_hashes(words, bounds[:-1], bounds[1:]),
                sequence_hashes(words._replace(hash=mix(words.hash)), bounds[:-1], bounds[1:]),
            ]
            at, phrases = _noted_phrases(words)
            text = words.text[at]
            order = np.lexsort((at, phrases, text))
            at, phrases, text = at[order], phrases[order], text[order]
            same = (phrases[1:] == phrases[:-1]) & (text[1:] == text[:-1])
            first, again = np.append(True, ~same)[: len(at)], np.append(same, False)[: len(at)]
            at, phrases, text, again = at[first], phrases[first], text[first], again[first]
            found = pa.StructArray.from_arrays(
                [pa.array(phrases.view(np.int64)), pa.array((at - bounds[text]).astype(np.int32)), pa.array(again)],
                names=["phrase", "first_word", "again"],
            )
            yield pa.record_batch(
                [
                    batch.column(0).slice(texts.first_row, n),
                    pa.array(np.diff(bounds)),
                    *[pa.array(key.view(np.int64)) for key in keys],
                    pa.ListArray.from_arrays(group_bounds(text, n).astype(np.int32), found),
                ],
                names=["doc_id", "n_words", "key1", "key2", "phrases"],
            )


def find_phrases(words: Words, phrases: np.ndarray) -> np.ndarray:
    """Where any of the phrases occurs, given where each occurs once (all as word indexes)."""
    # Each different word is one character, so a phrase is a string of six.
    _, letter = np.unique(words.hash, return_inverse=True)
    letter = letter % 1_000_000 + 1
    letter = np.where(letter < 0xD800, letter, letter + 0x800).astype("<u4")
    text = letter.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in phrases.tolist():
        automaton.add_word(text[at : at + PHRASE_WORDS])
    automaton.make_automaton()
    found = np.fromiter((end for end, _ in automaton.iter(text)), dtype=np.int64) - PHRASE_WORDS + 1
    return found[words.text[found] == words.text[found + PHRASE_WORDS - 1]]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows over recurring phrases: hash, document and first word."""
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            n = len(texts.bounds) - 1
            words = find_words(texts, NOT_SPACE)
            bounds = group_bounds(words.text, n)
            known = batch.column(2).slice(texts.first_row, n)
            phrases = known.flatten().to_numpy() + np.repeat(bounds[:-1], known.value_lengths().to_numpy())
            start, hashes = run_hashes(words, WINDOW_WORDS)
            covered = np.zeros(len(words.hash) + 1, dtype=np.int64)
            found = find_phrases(words, phrases)
            np.add.at(covered, np.maximum(found - (WINDOW_WORDS - PHRASE_WORDS), 0), 1)
            np.add.at(covered, found + 1, -1)
            wanted = np.cumsum(covered)[start] > 0
            start, hashes = start[wanted], hashes[wanted]
            text = words.text[start]
            yield pa.record_batch(
                [
                    pa.array(hashes.view(np.int64)),
                    batch.column(0).slice(texts.first_row, n).take(pa.array(text)),
                    pa.array((start - bounds[text]).astype(np.int32)),
                ],
                names=["window", "doc_id", "first_word"],
            )


@F.pandas_udf(ArrayType(IntegerType()))
def _stretches(starts: pd.Series) -> pd.Series:
    """Join windows that touch: the first word of each stretch and the one after its last, in turn."""

    def join(own: np.ndarray) -> np.ndarray:
        own = np.sort(own)
        gaps = np.flatnonzero(np.diff(own) > WINDOW_WORDS)
        return np.stack([own[np.append(0, gaps + 1)], own[np.append(gaps, -1)] + WINDOW_WORDS], axis=1).ravel()

    return starts.map(join)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Documents with words to remove: doc_id, ``whole`` if all are, else ``stretches``, bounds of what goes, in turn."""
    docs = in_short_batches(docs.select("doc_id", "text")).filter("doc_id is not null")
    noted = save(docs.mapInArrow(_note, _NOTED).filter(f"n_words >= {WINDOW_WORDS}"), "noted_phrases")
    same = ["n_words", "key1", "key2"]
    firsts = noted.groupBy(same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = noted.select("doc_id", *same).join(firsts, same).filter("doc_id != first").select("doc_id")
    copies = save(copies, "copied_texts")

    phrases = noted.select("doc_id", "key1", F.inline("phrases"))
    recurring = phrases.groupBy("phrase").agg(
        F.min("key1").alias("low"), F.max("key1").alias("high"), F.max("again").alias("again")
    )
    recurring = recurring.filter("low < high or again").select("phrase")
    located = phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("first_word").alias("phrases"))
    located = save(located.join(copies, "doc_id", "left_anti"), "recurring_phrases")

    windows = docs.join(mark_if_small(located, "phrases"), "doc_id").select("doc_id", "text", "phrases")
    windows = windows.mapInArrow(_windows, "window long, doc_id long, first_word int")
    place = F.struct("doc_id", "first_word")
    earliest = windows.groupBy("window").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    earliest = earliest.filter("earliest < latest").select("window", "earliest")
    later = windows.join(earliest, "window").filter(place > F.col("earliest"))
    stretches = later.groupBy("doc_id").agg(_stretches(F.collect_list("first_word")).alias("stretches"))
    return stretches.select("doc_id", F.lit(False).alias("whole"), "stretches").union(
        copies.select("doc_id", F.lit(True), F.array().cast("array<int>"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked words out of each text (text, whole, stretches)."""
    for batch in batches:
        rows = []
        for text, whole, stretches in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            kept = [] if whole else words
            if stretches:
                begins, ends = [0, *stretches[1::2]], [*stretches[::2], len(words)]
                kept = [word for a, b in zip(begins, ends, strict=True) for word in words[a:b]]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        yield pa.RecordBatch.from_pylist(
            [{"n_words": a, "n_removed": b, "kept": c} for a, b, c in rows],
            pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]),
        )


def kept_words(text: Column, whole: Column, stretches: Column) -> Column:
    """A struct: ``n_words``, ``n_removed`` and ``kept``, the words that stay with one space between them."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, wholes: pd.Series, all_stretches: pd.Series) -> pd.DataFrame:
        columns = [pa.array(texts, pa.string()), pa.array(wholes, pa.bool_()), pa.array(all_stretches, pa.list_(pa.int32()))]
        return pa.Table.from_batches(_cut([pa.record_batch(columns, names=["text", "whole", "stretches"])])).to_pandas()

    return cut(text, whole, stretches)


def remove_repeated_passages(docs: DataFrame, result: str = "passages") -> DataFrame:
    """Every row of ``docs`` with a struct named ``result``: what ``kept_words`` says of its text."""
    repeated = save(repeated_stretches(docs), "repeated_stretches")
    marks = repeated.select(F.col("doc_id").alias("_marked_id"), F.col("whole").alias("_whole"), F.col("stretches").alias("_cut"))
    joined = docs.join(mark_if_small(marks, "_cut"), docs["doc_id"] == F.col("_marked_id"), "left")
    passages = kept_words(docs["text"], F.coalesce("_whole", F.lit(False)), F.col("_cut"))
    return joined.select(*[docs[name] for name in docs.columns], passages.alias(result))
