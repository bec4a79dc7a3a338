"""Tell the language of a text by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: the product of theirs, the first rotated by two places and the
second by one, so that order counts. The sum over a text is its profile, the sum
over a language's texts is the language's prototype, and a text is in the language
whose prototype has the largest cosine with its profile.

Case does not count, and whatever is no letter separates words. Null texts, empty
ones and texts without any letter are in language ``und`` with score 0. Of equally
similar languages the first in alphabetical order is taken. Labels that are null
teach nothing; without any label every text is ``und``.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.saved import in_short_batches, mark_if_small, save
from amity.llm.word_arrays import Texts, text_blocks

UNKNOWN = "und"
DIMENSIONS = 512

#: A text is in none of the languages if its score lies so many standard deviations below the mean of labelled texts
#: of its language and length. Lengths are compared by powers of two; fewer labelled texts than this reject nothing.
UNUSUAL_DEVIATIONS = 5
LEAST_TEXTS = 30

_SPACE = 0x20
_TEXTS_AT_ONCE = 256


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter, or a space if it is neither letter nor accent; and whether it is a letter."""
    table = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, dtype=bool)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
            is_letter[code] = True
        elif unicodedata.combining(letter):
            table[code] = code
    return table, is_letter


@cache
def _letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter; the same in every process."""
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


def _profiles(texts: Texts) -> np.ndarray:
    """A profile for each text of a block; all zeros for texts without letters."""
    n = len(texts.bounds) - 1
    profiles = np.zeros((n, DIMENSIONS), dtype=np.float32)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    table, is_letter = _letters()
    letters, counted = table[codes], np.concatenate([[0], np.cumsum(is_letter[codes])])
    # One space before and after each text, none beside another.
    bounds = characters[texts.bounds]
    unlettered = np.diff(counted[bounds]) == 0
    letters = np.insert(letters, bounds, _SPACE)
    owner = np.repeat(np.arange(n + 1), np.diff(bounds + np.arange(n + 1), prepend=-1))
    kept = np.ones(len(letters), dtype=bool)
    kept[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    letters, owner = letters[kept], owner[kept] - 1
    alphabet, letter = np.unique(letters, return_inverse=True)
    size, last = len(alphabet), len(letters) - 2
    if last <= 0:
        return profiles
    three = (letter[:last].astype(np.int64) * size + letter[1:-1]) * size + letter[2:]
    # A space in the middle would join two words.
    inside = letters[1:-1] != _SPACE
    three, owner = three[inside], owner[1:-1][inside]
    found, which = _distinct(three, size**3)
    vectors = np.stack([_letter_vector(int(code)) for code in alphabet])
    bound = np.roll(vectors, 2, axis=1)[found // size**2] * np.roll(vectors, 1, axis=1)[found // size % size]
    bound = (bound * vectors[found % size]).astype(np.float32)
    for first in range(0, n, _TEXTS_AT_ONCE):
        a, b = np.searchsorted(owner, [first, first + _TEXTS_AT_ONCE])
        rows = min(_TEXTS_AT_ONCE, n - first)
        counts = np.bincount((owner[a:b] - first) * len(found) + which[a:b], minlength=rows * len(found))
        profiles[first : first + rows] = counts.reshape(rows, -1).astype(np.float32) @ bound
    profiles[unlettered] = 0
    return profiles


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and for each value its index among them; by a table if ``limit`` allows."""
    if limit > 1 << 23:
        return np.unique(values, return_inverse=True)
    table = np.zeros(limit, dtype=np.int32)
    table[values] = 1
    found = np.flatnonzero(table)
    table[found] = np.arange(len(found))
    return found, table[values]


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


class LanguageModel(NamedTuple):
    """Languages in alphabetical order and their prototypes, of length 1."""

    languages: list[str]
    prototypes: np.ndarray

    def similarities(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of texts: whether each has letters, and its cosine with each language."""
        for texts in text_blocks(column):
            profiles = _profiles(texts)
            yield profiles.any(axis=1), _unit(profiles) @ self.prototypes.T

    def predict(self, text: Column) -> Column:
        """A struct for each text: ``lang``, and ``score``, the cosine from 0 to 1."""

        @F.pandas_udf("lang string, score double")
        def predict(texts: pd.Series) -> pd.DataFrame:
            languages, scores = [], []
            for known, cosines in self.similarities(pa.array(texts, pa.string())):
                if not self.languages:
                    known[:], cosines = False, np.zeros((len(known), 1))
                best = np.argmax(cosines, axis=1)
                languages += [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0))
            return pd.DataFrame({"lang": languages, "score": np.concatenate(scores or [np.zeros(0)]).astype(float)})

        return predict(text)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Prototypes of the languages in ``labelled`` (doc_id, text, lang)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, row = np.array(batch.column(1).to_pylist()), 0
            for texts in text_blocks(batch.column(0)):
                profiles = _unit(_profiles(texts))
                own = languages[row : row + len(profiles)]
                row += len(profiles)
                for lang in set(own.tolist()):
                    sums[lang] = sums.get(lang, 0) + profiles[own == lang].sum(axis=0, dtype=np.float64)
        yield pa.record_batch(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "profile"],
        )

    taught = in_short_batches(labelled.select("text", "lang")).filter("lang is not null")
    sums = taught.mapInArrow(add_up, "lang string, profile array<double>")
    sums = sums.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "sum"))).alias("sums")).collect()
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS), dtype=np.float32))
    rows.sort(key=lambda row: row["lang"])
    prototypes = np.array([[x["sum"] for x in row["sums"]] for row in rows]).reshape(len(rows), -1)
    return LanguageModel([row["lang"] for row in rows], _unit(prototypes).astype(np.float32))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Keep documents (doc_id, text, lang and any others) in a language that the labels among them teach.

    Texts without letters go, and those that are far less like their nearest language than its labelled texts
    of that length are. Without any label every document goes.
    """
    model = learn_languages(docs)
    length = F.floor(F.log2(F.greatest(F.length("text"), F.lit(1)))).alias("length")
    found = in_short_batches(docs).select(F.struct("*").alias("doc"), model.predict(F.col("text")).alias("found"), length)
    found = save(found.select("doc", "found.lang", "found.score", "length"), "scored_texts")
    lowest = F.avg("score") - UNUSUAL_DEVIATIONS * F.stddev("score")
    usual = found.filter("doc.lang is not null").groupBy("lang", "length").agg(lowest.alias("lowest"), F.count("*").alias("texts"))
    usual = save(usual.filter(F.col("texts") >= LEAST_TEXTS).drop("texts"), "usual_scores")
    found = found.filter(F.col("lang") != UNKNOWN).join(mark_if_small(usual), ["lang", "length"], "left")
    return found.filter(F.col("lowest").isNull() | (F.col("score") >= F.col("lowest"))).select("doc.*")
