"""From raw documents to packed training sequences.

Each stage takes (spark, docs, path), works on all documents that the stage before it
kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewatch.functions.workspace import job_folder
from rewatch.llm import language, packing, repeats, simhash

PASSAGE = 200  # bytes; over fifty words of running text are hardly ever shorter


def known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents with text in a language. Null texts and texts without a letter go; a
    missing ``lang`` is filled in. The classifier learns from the labelled rows; if there
    are none, ``lang`` stays as it is."""
    known = F.col("lang_pred") != language.UNKNOWN
    found = language.identify(docs, docs, whole_rows=True).filter(known | F.col("row.text").rlike(r"\p{L}"))
    filled = F.coalesce("row.lang", F.when(known, F.col("lang_pred"))).alias("lang")
    return found.select(*[filled if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle=3, max_bits=3).select(*docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, without the passages of over fifty words, or of 400 bytes, that occur
    more than once. A character that a passage's edge cuts through goes with it."""
    long_enough = lambda run: len(run) >= 400 or len(run.split()) > 50
    left = repeats.remove_repeats(docs, length=PASSAGE, readable=True, goes=long_enough)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return left.withColumn("text", F.col("kept")).select(*[new.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(packing.byte_lengths(docs))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", unrepeated_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``path``. Each result is
    written to the shared folder and read again by the next stage."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        folder = job_folder(spark, f"corpus-{name}")
        stage(spark, docs, path).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
