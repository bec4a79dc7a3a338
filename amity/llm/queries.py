"""Reports over a folder of tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

Every report reads the whole table and derives its columns from the results of
one of the operators in this package.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import session
from amity.llm import entropy_model, filter_audit, language_id, license_scan, main_text, packing, repeated_passages, streaming_bpe, text_duplicates, token_files, vector_duplicates


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back and report where each document lies.

    Columns: doc_id, start, n_tokens (with the end id) and the checksum of its ids.
    """
    folder = session.new_work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    docs = token_files.read_token_files(spark, folder)
    n_tokens = F.floor(F.octet_length("ids") / 4)
    return docs.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids and report each piece, with the checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents as a stream, decode the ids again and report both results' digests."""
    docs = streaming_bpe.encode_and_decode(_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return docs.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    The other quarter, picked by a checksum of the id, is held out for judging the predictions.
    """
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names (``base_labels``) or quotes (added in ``labels``).

    ``n_base`` counts the places of licence names, ``first_word`` and ``last_word`` are where the first and the
    last start. ``score`` is 1 if a name is found, else the best covered share of a notice's wording.
    """
    found = license_scan.scan_licenses(_table(spark, base_dir, "documents"))
    named = F.array_distinct("places.label")
    quoted = F.array_distinct("spans.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))))
        .alias("score"),
        "spans",
    )


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = main_text.extract_main_text(_table(spark, base_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more: links and group of each, and which one of a group to keep."""
    linked = vector_duplicates.link_vectors(_table(spark, base_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share three quarters of their word shingles: the group of each, and which one to keep."""
    linked = text_duplicates.link_texts(_table(spark, base_dir, "documents"))
    return linked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier: word counts and a digest of the kept words."""
    docs = repeated_passages.remove_repeated_passages(_table(spark, base_dir, "documents").select("doc_id", "text"))
    kept_sha256 = F.sha2("passages.kept", 256).alias("kept_sha256")
    return docs.select("doc_id", "passages.n_words", "passages.n_removed", kept_sha256)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove for each source, in every order in which they can be applied."""
    return filter_audit.filter_orders(filter_audit.count_failures(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable every document is by a language model that nine tenths of them teach.

    The other tenth, picked by a checksum of the id, is held out for judging the model.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = entropy_model.score_texts(docs, docs.filter(~F.coalesce(held_out, F.lit(False))))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
