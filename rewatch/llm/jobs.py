"""Runnable jobs ``(spark, path)`` over the tables in a folder. Each applies one
operation of this package to a whole table and returns its results, mostly as counts
and checksums that are cheap to compare between runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewatch.llm import bpe, language, licences, main_text, neighbours, overlap, packing, phrases, repeats, simhash, top_products


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text.main_text(_table(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with the byte-level BPE file ``tokenizer`` (by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR) and decode it again."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    coded = bpe.decode(bpe.encode(_table(spark, path, "documents"), definition), definition)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_labels(spark: SparkSession, path: str) -> DataFrame:
    """Licences and rights notices in every document."""
    return licences.licence_summary(licences.scan_licences(_table(spark, path, "documents")))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones;
    ``held_out`` marks the fifth that accuracy can be measured on."""
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into training sequences of four permitted lengths."""
    return packing.pack(packing.byte_lengths(_table(spark, path, "documents")))


def texts_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur
    more than once. In ``text``, a character that a cut left incomplete is marked by U+FFFD."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, length=400).select(
        F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_classes(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return simhash.near_duplicates(_table(spark, path, "documents"), shingle=3, max_bits=3)


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, path, "embeddings"), F.col("id") % 100 == 0, k=10)


def largest_products(spark: SparkSession, path: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth vector."""
    return top_products.top_products(_table(spark, path, "embeddings"), F.col("id") % 50 == 0, k=5)


def set_phrases(spark: SparkSession, path: str) -> DataFrame:
    """The 2,000 strongest set phrases of every language."""
    return phrases.collocations(_table(spark, path, "documents"), least=30, covered=80, top=2000)


def overlap_classes(spark: SparkSession, path: str) -> DataFrame:
    """The class of documents that share four fifths of their five-word shingles."""
    return overlap.overlap_classes(_table(spark, path, "documents"), shingle=5, percent=80)
