"""Score texts with a hashed maximum-entropy language model.

The model predicts each token from the three before it. Its softmax is factored: first
it chooses a class, then, for frequent words, the word within the class. Frequent words
are dealt over half of the classes; all others are classed by their last two letters, and
their share of a class follows from discounted counts, which leaves room for unknown words.
Scores for the classes and words add up weights of active features: the tokens before
(n-grams) and tokens further back alone (skips). Features are hashed to the rows of
one weight table, so the model's size is fixed, however many features the corpus has.

Training starts from the words' frequencies. Each task runs gradient steps over its own
texts, and its changes to the weights are averaged by how often it has seen each feature.

Null and empty texts consist of the end token alone. Rows with equal ids or texts are
scored, and learned from, each by itself. Without any training text every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.saved import in_short_batches, save
from amity.llm.word_arrays import NOT_SPACE, Texts, find_words, mix, text_blocks

#: Classes of frequent words, words in each at most, and classes of endings.
FREQUENT_CLASSES, CLASS_WORDS, ENDINGS = 32, 64, 32
#: A word is frequent if it is at least this share of all tokens, so there are at most as many as the classes hold.
FREQUENT_SHARE = 1 / (FREQUENT_CLASSES * CLASS_WORDS)
#: Counts of words with at least this share go to every task (2**20 words at most); those of rarer ones are joined.
SENT_SHARE = 1 / (1 << 20)

#: Rows of the weight table (their numbers fit into 16 bits, which sort fast), and rows that travel together.
ROWS = 1 << 16
ROWS_TOGETHER = 256
#: Tokens in a gradient step, and its size.
STEP_TOKENS = 8192
STEP_SIZE = 0.3

_CLASSES = FREQUENT_CLASSES + ENDINGS
_START = FREQUENT_CLASSES * CLASS_WORDS + ENDINGS
_END_HASH = np.uint64(0x656E64)
_IMPOSSIBLE = np.float32(-30)


class Tokens(NamedTuple):
    """The tokens of a block of texts, each text's end included: text index, hash and class of the ending."""

    text: np.ndarray
    hash: np.ndarray
    ending: np.ndarray


def find_tokens(texts: Texts) -> Tokens:
    words, n = find_words(texts, NOT_SPACE, fold_case=True), len(texts.bounds) - 1
    lower = np.arange(256, dtype=np.uint64)
    lower[0x41:0x5B] += np.uint64(32)
    letters = lower[texts.data]
    last = letters[words.end - 1] if len(words.end) else words.hash
    before = np.where(words.end - words.start > 1, letters[words.end - 2], np.uint64(0)) if len(words.end) else words.hash
    text = np.repeat(np.arange(n), np.bincount(words.text, minlength=n) + 1)
    is_word = np.ones(len(text), dtype=bool)
    is_word[:-1] = text[1:] == text[:-1]
    is_word[-1:] = False
    hashes, ending = np.full(len(text), _END_HASH), np.zeros(len(text), dtype=np.int32)
    hashes[is_word] = words.hash
    ending[is_word] = mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)
    return Tokens(text, hashes, ending)


class Vocabulary(NamedTuple):
    """What the counts of the training tokens say.

    Sizes of the token and word sets; sorted hashes and symbols of frequent words; sorted hashes and counts of all
    words that are sent; tokens and words of each ending; the discount; and the first scores of classes and words.
    """

    n_tokens: int
    n_words: int
    frequent: np.ndarray
    symbols: np.ndarray
    sent: np.ndarray
    counts: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    discount: float
    class_scores: np.ndarray
    word_scores: np.ndarray


def _look_up(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes stand among sorted keys, and whether they do."""
    if not len(keys):
        return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: word (its hash), ending, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                held.append(find_tokens(texts))
                size += len(held[-1].hash)
                if size > 2_000_000:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[Tokens]) -> pa.RecordBatch:
        hashes, ending = np.concatenate([t.hash for t in held]), np.concatenate([t.ending for t in held])
        found, first, n = np.unique(hashes, return_index=True, return_counts=True)
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(ending[first]), pa.array(n)], ["word", "ending", "n"])

    counts = in_short_batches(docs.select("text")).mapInArrow(count, "word long, ending int, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather from saved token counts what every task needs."""
    total = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    n_tokens, n_words, once, twice = (x or 0 for x in total)
    sent = counts.filter(F.col("n") >= n_tokens * SENT_SHARE).select("word", "n").toArrow()
    hashes, n = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]

    often = np.flatnonzero(n >= n_tokens * FREQUENT_SHARE)
    place = np.empty(len(often), dtype=np.int64)
    place[np.lexsort((hashes[often], -n[often]))] = np.arange(len(often))
    symbols = place % FREQUENT_CLASSES * CLASS_WORDS + place // FREQUENT_CLASSES
    rare = counts.filter(F.col("n") < n_tokens * FREQUENT_SHARE).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    tokens, words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in rare.collect():
        tokens[row["ending"]], words[row["ending"]] = row["n"], row["words"]

    word_counts = np.zeros(FREQUENT_CLASSES * CLASS_WORDS)
    word_counts[symbols] = n[often]
    word_counts = word_counts.reshape(FREQUENT_CLASSES, CLASS_WORDS)
    of_class = np.concatenate([word_counts.sum(axis=1), tokens + 1])
    with np.errstate(divide="ignore"):
        class_scores = np.maximum(np.log(of_class / of_class.sum()), _IMPOSSIBLE).astype(np.float32)
        word_scores = np.maximum(np.log(word_counts / np.maximum(word_counts.sum(axis=1, keepdims=True), 1)), _IMPOSSIBLE)
    # The absolute discount of Ney, Essen and Kneser (1994).
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    return Vocabulary(
        n_tokens, n_words, hashes[often], symbols, hashes, n, tokens, words, discount, class_scores, word_scores.astype(np.float32)
    )


def _rows(kind: int, *parts: np.ndarray) -> np.ndarray:
    """Rows of the weight table for features of one kind."""
    key = np.full(len(parts[0]), kind, dtype=np.uint64)
    for part in parts:
        key = key * np.uint64(4099) + part.astype(np.uint64)
    return (mix(key) % np.uint64(ROWS)).astype(np.uint16)


class Events(NamedTuple):
    """Choices of one softmax: rows of the active features (features x choices), first scores, and the outcome."""

    rows: np.ndarray
    first: np.ndarray
    outcome: np.ndarray


def find_events(tokens: Tokens, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its class, its place in the class (-1 if it isn't frequent), and the rows of both softmaxes."""
    at, frequent = _look_up(vocabulary.frequent, tokens.hash)
    symbol = np.where(frequent, vocabulary.symbols[at] if len(vocabulary.symbols) else 0, _START - ENDINGS + tokens.ending)
    back = []
    for k in (1, 2, 3):
        earlier = np.full(len(symbol), _START)
        same = tokens.text[k:] == tokens.text[:-k]
        earlier[k:][same] = symbol[:-k][same]
        back.append(earlier)
    one, two, three = back
    own = np.where(frequent, symbol // CLASS_WORDS, FREQUENT_CLASSES + tokens.ending)
    of_class = np.stack([_rows(1, one), _rows(2, one, two), _rows(3, two), _rows(4, three)])
    of_word = np.stack([_rows(5, own, one), _rows(6, own, two)])
    return own, np.where(frequent, symbol % CLASS_WORDS, -1), of_class, of_word


def _scores(weights: np.ndarray, events: Events) -> np.ndarray:
    """The scores of all outcomes of each choice, the largest being 0."""
    scores = weights.take(events.rows[0], axis=0)
    scores += events.first
    for rows in events.rows[1:]:
        scores += weights.take(rows, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def _outcome_shares(weights: np.ndarray, events: Events) -> np.ndarray:
    """The log10 probability of each choice's outcome."""
    scores = _scores(weights, events)
    outcome = scores[np.arange(len(scores)), events.outcome].astype(np.float64)
    return (outcome - np.log(np.exp(scores, out=scores).sum(axis=1))) / np.log(10)


def _slopes(weights: np.ndarray, events: Events) -> np.ndarray:
    """How the loss of each choice changes with the scores of its outcomes."""
    slopes = _scores(weights, events)
    np.exp(slopes, out=slopes)
    slopes /= slopes.sum(axis=1, keepdims=True)
    slopes[np.arange(len(slopes)), events.outcome] -= 1
    return slopes


def _steps(tokens: Tokens, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, Events]]:
    """The choices of a block, some at a time, with the indexes of their tokens: classes, then words within them."""
    own, place, of_class, of_word = find_events(tokens, vocabulary)
    for at in range(0, len(own), STEP_TOKENS):
        some = np.arange(at, min(at + STEP_TOKENS, len(own)))
        yield some, Events(of_class[:, some], vocabulary.class_scores, own[some])
        some = some[place[some] >= 0]
        if len(some):
            yield some, Events(of_word[:, some], vocabulary.word_scores[own[some]], place[some])


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Learn the weight table from all texts, in one distributed round."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary._replace(sent=None, counts=None))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = np.zeros((ROWS, CLASS_WORDS), dtype=np.float32), np.zeros(ROWS, dtype=np.float32)
        squares = np.full(ROWS, 1e-6, dtype=np.float32)
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                for _, events in _steps(find_tokens(texts), shared.value):
                    slopes = _slopes(weights, events)
                    for rows in events.rows:
                        order = np.argsort(rows, kind="stable")
                        ordered = rows[order]
                        first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
                        found = ordered[first]
                        # Sums of complex numbers add two slopes at a time.
                        change = np.add.reduceat(slopes.take(order, axis=0).view(np.complex64), first, axis=0).view(np.float32)
                        times = np.diff(first, append=len(rows))
                        squares[found] += np.einsum("ij,ij->i", change, change)
                        seen[found] += times
                        weights[found] -= STEP_SIZE * change / np.sqrt(squares[found])[:, None]
        for at in range(0, ROWS, ROWS_TOGETHER):
            part = slice(at, at + ROWS_TOGETHER)
            if seen[part].any():
                learned = [weights[part].astype(np.float16).tobytes()], [seen[part].tobytes()]
                yield pa.record_batch([pa.array([at]), *map(pa.array, learned)], ["at", "weights", "seen"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, weights, seen in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                seen = np.frombuffer(seen, dtype=np.float32).astype(np.float64)[:, None]
                weights = np.frombuffer(weights, dtype=np.float16).reshape(-1, CLASS_WORDS) * seen
                before = sums.get(at, (0, 0))
                sums[at] = before[0] + weights, before[1] + seen
        for at, (weights, seen) in sums.items():
            mean = (weights / np.maximum(seen, 1)).astype(np.float32)
            yield pa.record_batch([pa.array([at]), pa.array([mean.tobytes()])], ["at", "weights"])

    learned = in_short_batches(docs.select("text")).mapInArrow(learn, "at long, weights binary, seen binary")
    table = np.zeros((ROWS, CLASS_WORDS), dtype=np.float32)
    for row in learned.repartition("at").mapInArrow(average, "at long, weights binary").toLocalIterator():
        table[row["at"] : row["at"] + ROWS_TOGETHER] = np.frombuffer(row["weights"], dtype=np.float32).reshape(-1, CLASS_WORDS)
    return table


_SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,ending:int,times:int>>"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all texts of ``docs`` (doc_id, text) with a model learned from the texts of ``training``.

    Returns for each row: doc_id, n_tokens, n_known (tokens that training has), train_tokens, base_score (the log10
    probability by smoothed frequencies alone) and score (that by the model).
    """
    counts = save(count_tokens(training), "token_counts")
    vocabulary = read_vocabulary(counts)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, train(training, vocabulary)))
    base = np.log10(vocabulary.n_tokens + 0.1 * (vocabulary.n_words + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = model.value
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                tokens, n = find_tokens(texts), len(texts.bounds) - 1
                shares = np.zeros(len(tokens.text))
                for some, events in _steps(tokens, vocabulary):
                    shares[some] += _outcome_shares(weights, events)
                at, known = _look_up(vocabulary.sent, tokens.hash)
                count = np.where(known, vocabulary.counts[at] if len(vocabulary.counts) else 0, 0)
                rare = known & (count < vocabulary.n_tokens * FREQUENT_SHARE)
                of_ending = vocabulary.ending_tokens[tokens.ending[rare]] + 1
                shares[rare] += np.log10((count[rare] - vocabulary.discount) / of_ending)
                frequency = np.where(known, np.log10(count + 0.1) - base, 0)
                sums = [np.bincount(tokens.text, x, minlength=n) for x in (np.ones(len(known)), known, frequency, shares)]
                ids = batch.column(0).slice(texts.first_row, n)
                columns = [ids, *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])]
                yield pa.record_batch([*columns, _left(tokens, ~known, n)], [c.split()[0] for c in _SCORED.split(", ")])

    scored = in_short_batches(docs.select("doc_id", "text")).mapInArrow(score, _SCORED)
    scored = save(scored.withColumn("row", F.monotonically_increasing_id()), "scored_texts")

    # Words too rare for the counts sent to every task.
    endings = F.array([F.lit(float(x + 1)) for x in vocabulary.ending_tokens])
    unknown = F.array([F.lit(float(x * vocabulary.discount + 1)) for x in vocabulary.ending_words])
    rare = scored.select("row", F.inline("rare")).join(counts.select("word", "n"), "word", "left")
    known = F.col("n").isNotNull()
    share = F.when(known, F.col("n") - vocabulary.discount).otherwise(unknown[F.col("ending")]) / endings[F.col("ending")]
    rare = rare.select(
        "row",
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(0).cast("long").alias("n_tokens"),
        F.when(known, F.col("times")).otherwise(0).cast("long").alias("n_known"),
        (F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(base))).alias("base_score"),
        (F.col("times") * F.log10(share)).alias("score"),
    )
    parts = scored.select(*rare.columns).union(rare)
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    return parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums).select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _left(tokens: Tokens, left: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` texts the distinct tokens that are ``left``, with how often they occur."""
    text, hashes, ending = tokens.text[left], tokens.hash[left], tokens.ending[left]
    order = np.lexsort((hashes, text))
    text, hashes, ending = text[order], hashes[order], ending[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    times = np.diff(first, append=len(text)).astype(np.int32)
    names = ["word", "ending", "times"]
    rows = pa.StructArray.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(ending[first]), pa.array(times)], names=names)
    bounds = np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), rows)
