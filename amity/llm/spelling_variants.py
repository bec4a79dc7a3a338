"""Group spelling variants of words with a permuterm index.

Every word gets a terminator and is rotated by each number of letters, so that any
letter can come to stand last. Sorted, words that differ in that letter only are
neighbours: they share all of the rotation before it. A rotation's part without its
last letter is thus the prefix range in which replacements meet, and a word that lacks
the letter has exactly that part as a rotation of its own. One scan over the sorted
rotations finds every pair of words that are one edit apart, with at most one member for
each letter in a range, so nothing is compared pair by pair.

Null texts hold no words. Repeated rows count as often as they occur. Of near words
that are equally frequent the first in code-point order is preferred.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.saved import in_short_batches, save

#: Shortest words, fewest occurrences, and how much more frequent a word's standard form must be.
SHORTEST = 7
FEWEST = 2
TIMES_MORE = 10

#: Stands behind a word's last letter; it is no letter itself.
TERMINATOR = "$"
#: Letters of the words: a-z and the Latin-1 ones, in lower-cased text.
LETTERS = "a-zÀ-ÿ"

#: Distinct words that a task counts before it hands the counts on.
_WORDS_AT_ONCE = 300_000


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only."""
    return text.encode("utf-8", "replace").lower().decode()


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The words of at least ``shortest`` letters in all texts, with the number of their occurrences: word, n."""
    long_words = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def as_batch(counts: Counter[str]) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.record_batch(columns, names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(long_words.findall(lower_ascii(text.as_py() or "")))
                if len(counts) > _WORDS_AT_ONCE:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    counted = in_short_batches(docs.select("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of words (word, n) that edits are found by: shared, edit, word, n.

    ``shared`` is what near words have in common. ``edit`` is 0 for a whole rotation, and for one without its last
    letter 1 if that letter equals the one before it in the word, else 2. Deleting either of two equal letters gives
    the same word; only the first of them counts as deleted.
    """
    start = lambda i: F.substring("word", F.lit(1), i)
    rest = lambda i: F.substring("word", i + 1, F.length("word"))
    letter = lambda i: F.substring("word", i, F.lit(1))
    whole = F.transform(
        F.sequence(F.lit(0), F.length("word")),
        lambda i: F.struct(F.concat(rest(i), F.lit(TERMINATOR), start(i)).alias("shared"), F.lit(0).alias("edit")),
    )
    without_last = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.struct(
            F.concat(rest(i), F.lit(TERMINATOR), start(i - 1)).alias("shared"),
            F.when((i > 1) & (letter(i) == letter(i - 1)), 1).otherwise(2).alias("edit"),
        ),
    )
    return words.select("word", "n", F.inline(F.concat(whole, without_last))).select("shared", "edit", "word", "n")


def _near_words(rows: pa.Table, run: np.ndarray) -> pa.RecordBatch:
    """For each member of a run of near words: how many it is near to there, and the most frequent other one."""
    size = np.bincount(run)
    first = np.cumsum(size) - size
    edit = rows["edit"].to_numpy()
    whole = np.bincount(run, edit == 0).astype(np.int64)
    deleted = np.bincount(run, edit == 2).astype(np.int64)
    at = np.flatnonzero(size[run] > 1)
    own, edit = run[at], edit[at]
    near = np.where(edit == 0, deleted[own], size[own] - whole[own] - 1 + whole[own] * (edit == 2))
    best = pa.array(np.where(first[own] == at, at + 1, first[own]))
    columns = [rows["word"].take(pa.array(at)), pa.array(near), rows["word"].take(best), rows["n"].take(best)]
    return pa.table(columns, names=["word", "near", "best", "best_n"]).combine_chunks()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find near words in sorted rotations; the last run of a batch is held until the next batch has shown its end."""
    held = None
    for batch in chain(batches, [None]):
        parts = [part for part in (held, batch) if part is not None and part.num_rows]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks()
        shared = rows["shared"].combine_chunks()
        starts = np.ones(len(rows), dtype=np.int64)
        starts[1:] = pc.not_equal(shared[1:], shared[:-1]).to_numpy(zero_copy_only=False)
        if batch is not None:
            end = int(np.flatnonzero(starts)[-1])
            held = rows.slice(end).to_batches()[0]
            rows, starts = rows.slice(0, end), starts[:end]
        if len(rows):
            yield from _near_words(rows, np.cumsum(starts) - 1).to_batches()


def _follow(forms: DataFrame) -> DataFrame:
    """For words and their forms (word, form): the last form that forms lead to, as ``root``.

    Each round doubles the steps followed. A form is always more frequent than its word, so there is no circle.
    """
    reached = save(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = save(moved, "spelling_roots")
        reached = moved.drop("next")
        if moved.filter("next is not null").isEmpty():
            return reached


def group_variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """Each word's standard spelling, for distinct words with their frequencies (word, n).

    A word's ``form`` is the most frequent of the words one edit away, if it is at least ``times_more`` times as
    frequent as the word; ``root`` is where forms lead in the end. Returns word, form, root, n, n_near (words one
    edit away) and form_n (the form's frequency).
    """
    words = save(words.select("word", "n"), "spelling_words")
    order = ["shared", F.desc("n"), "word"]
    near = rotations(words).repartition("shared").sortWithinPartitions(*order).mapInArrow(_scan, "word string, near long, best string, best_n long")
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("best_n"), "best")).alias("best"))
    near = near.select("word", "n_near", F.col("best.best"), (-F.col("best.col1")).alias("best_n"))
    frequent = F.col("best_n") >= times_more * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best_n")).alias("form_n"),
    )
    found = save(found, "spelling_forms")
    roots = _follow(found.filter("form is not null"))
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
