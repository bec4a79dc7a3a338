"""Turn a table of documents into training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on what its predecessor kept.
All but the last return documents again, with the columns they came with:

1. ``language`` drops documents whose text is in none of the languages that the labels teach;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``repeated_passages`` cuts passages out of a text that occur in an earlier one;
4. ``packing`` encodes the texts and packs them into sequences of 1024 ids.

Documents with a null or empty text have no language and go in the first stage. A
document whose words are all cut stays, with an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.language_id import keep_known_languages
from amity.llm.packing import pack_documents
from amity.llm.queries import tokenizer_path
from amity.llm.repeated_passages import remove_repeated_passages
from amity.llm.saved import mark_if_small, save
from amity.llm.text_duplicates import link_texts


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    others = link_texts(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(mark_if_small(save(others, "near_duplicates")), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; a text without any stays as it is."""
    passages = "passages"
    while passages in map(str.lower, docs.columns):
        passages += "_"
    cut = F.col(f"{passages}.n_removed") > 0
    kept = remove_repeated_passages(docs, passages)
    kept = kept.withColumn("text", F.when(cut, F.col(f"{passages}.kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the texts' ids into sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base_dir), name)
    return docs
