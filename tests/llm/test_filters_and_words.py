"""Filter interactions, spelling variants and text probabilities against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from amity.llm import entropy_model, filter_audit, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part string, failed int"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words[: rng.choice([20, 400])], k=rng.randint(1, 500))) for _ in range(40)]
    texts += [texts[0], texts[1].upper(), texts[2] + " $5", "a " * 5000, None, "", " \t\n", "ÄÖ\xa0x", "A", texts[0]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["s0", "s1", None, ""][i % 4], "x", 1) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


def _failed(doc_id: int, text: str, first: int) -> set[str]:
    words = WORD.findall(text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": first < doc_id,
    }
    return {letter for letter, fail in fails.items() if fail}


def test_filters_in_every_order(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 3) for i in range(30)] + [(4, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_orders(filter_audit.count_failures(docs, labels)).collect()}
    first, parts = {}, defaultdict(list)
    for i, text in enumerate(_texts()):
        first.setdefault(text or "", i)
        good, toxic = i < 30 and (i % 2 == 1 or i == 4), i < 30 and (i % 3 == 1 or i == 4)
        parts[["s0", "s1", "", ""][i % 4]].append((_failed(i, text or "", first[text or ""]), good, toxic))
    want, removed_by = {}, Counter()
    for (part, rows), order in itertools.product(parts.items(), itertools.permutations("ABCDE")):
        left = rows
        for step, letter in enumerate(order, 1):
            removed = [row for row in left if letter in row[0]]
            left = [row for row in left if letter not in row[0]]
            earlier = sum(letter in row[0] for row in rows) - len(removed)
            alone = sum(row[0] == {letter} for row in rows)
            want[part, "".join(order), step] = (len(left), len(removed), earlier, alone, *(sum(r[k] for r in removed) for k in (1, 2)))
            removed_by[part, letter] += len(removed)
    assert got == {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in want.items()}
    assert filter_audit.filter_orders(filter_audit.count_failures(docs.limit(0), labels)).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([1, 3, 30, 400]) for _ in range(500)}
    words |= {"aaaa": 5, "aaa": 60, "aaaaa": 60}
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {a: [b for b in words if _near(a, b)] for a in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 10 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants.group_variants(none).count() == 0


def test_long_words_are_counted(docs):
    want = Counter(w for text in _texts() for w in re.findall("[a-zÀ-ÿ]+", spelling_variants.lower_ascii(text or "")) if len(w) >= 7)
    assert {r.word: r.n for r in spelling_variants.count_words(docs).collect()} == want


@pytest.mark.parametrize("sent_share", [entropy_model.SENT_SHARE, 1 / 500])
def test_base_scores_and_counts(docs, monkeypatch, sent_share):
    """Rare words give the same scores whether their counts are sent to all tasks or joined."""
    monkeypatch.setattr(entropy_model, "SENT_SHARE", sent_share)
    got = {r.doc_id: r for r in entropy_model.score_texts(docs, docs.filter("doc_id % 3 > 0")).collect()}
    tokens = {i: [*WORD.findall((text or "").encode().lower().decode()), None] for i, text in enumerate(_texts())}
    counts = Counter(token for i, own in tokens.items() if i % 3 for token in own)
    total = counts.total()
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score <= 0


def test_context_makes_held_out_texts_more_probable(spark):
    """Two made-up languages with the same word frequencies: only what stands before tells the words."""
    rng = random.Random(6)
    vocabulary = [["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 2], k=200))) for i in range(3000)]
    # Each of the four tasks learns from about 150,000 tokens; knowing the language is worth 0.3 a token.
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).cache()
    held_out = entropy_model.score_texts(docs.filter("doc_id >= 2950"), docs.filter("doc_id < 2950")).collect()
    assert all(r.score > r.base_score + 0.2 * r.n_tokens for r in held_out)


def test_without_training_texts(docs):
    scored = entropy_model.score_texts(docs, docs.limit(0)).collect()
    assert len(scored) == len(_texts())
    assert all((r.n_known, r.train_tokens, r.base_score) == (0, 0, 0) and math.isfinite(r.score) for r in scored)
