"""The stages that turn documents into training sequences. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages
from amity.llm.language_id import learn_languages

WORDS = {
    "en": "the house and water with them there which other through thought where every morning children weather",
    "de": "das haus und wasser nicht auch durch zwischen gegen immer morgen kinder wetter schreiben straße über",
    "fi": "talo ja vesi mutta kaikki aamulla lapset sää kirjoittaa katu yli hyvää päivää minä olen täällä",
}


def sentences(language: str, number: int, words: int = 120) -> list[str]:
    pick = random.Random(language)
    return [" ".join(pick.choices(WORDS[language].split(), k=words)) for _ in range(number)]


@pytest.fixture()
def docs(spark):
    """Forty English and forty German texts, labelled; Finnish ones and odd ones without a label."""
    texts = [(text, lang) for lang in ("en", "de") for text in sentences(lang, 40)]
    texts += [(text, None) for text in [*sentences("fi", 5), None, "", "́ ́̂", "12 34 !?"]]
    rows = [(i, text, lang, f"p{i}", None) for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, passages string, found int")


def test_texts_in_no_taught_language_go(spark, docs):
    kept = stages.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(80))
    assert stages.known_language(spark, docs.limit(0), "").count() == 0
    assert stages.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == 0


def test_languages_are_learned_from_every_label(spark):
    """One text among thousands of a language counts as much as any other."""
    rows = [(i, "aaa bbb", "x") for i in range(9000)] + [(9000, "ccc ddd", "x"), (9001, "eee", "y")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    without = learn_languages(spark.createDataFrame(rows[:9000] + rows[9001:], "doc_id long, text string, lang string"))
    assert model.languages == ["x", "y"]
    assert abs(model.prototypes[0] - without.prototypes[0]).max() > 1e-6
    assert (model.prototypes[1] == without.prototypes[1]).all()


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    copies = docs.filter("doc_id < 10").withColumns({"doc_id": F.col("doc_id") + 100, "text": F.concat("text", F.lit(" end"))})
    kept = stages.without_near_duplicates(spark, docs.union(copies), "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(len(docs.collect())))


def test_passages_go_where_they_occur_again(spark, docs):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"one {passage}", "en", "p", 1), (2, f"two {passage} more", "en", "q", 2), (3, "as  it is", "en", "r", 3), (4, None, None, None, None)]
    kept = stages.without_repeated_passages(spark, spark.createDataFrame(rows, docs.schema), "")
    assert kept.columns == docs.columns
    want = [rows[0], (2, "two more", "en", "q", 2), rows[2], rows[3]]
    assert sorted(map(tuple, kept.collect()), key=lambda row: row[0]) == want


def test_every_id_is_packed_once(spark, docs):
    pieces = stages.packed(spark, docs, "").select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    packed, filled = {}, {}
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.start)):
        assert piece.start == packed.get(piece.doc_id, 0)
        packed[piece.doc_id] = piece.start + piece.length
    assert packed == {piece.doc_id: piece.doc_tokens for piece in pieces} and len(packed) == docs.count()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 1024
