"""The corpus pipeline on the smallest documents: what each stage keeps and drops."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_clean_documents(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    known = corpus_pipeline.known_languages(spark, docs, path).checkpoint()
    assert known.columns == docs.columns
    assert known.count() == docs.filter(F.col("text").rlike(r"\p{L}")).count()
    single = corpus_pipeline.one_of_each_group(spark, known, path).checkpoint()
    assert single.columns == docs.columns
    assert single.select("text").distinct().count() == single.count() < known.count()
    left = corpus_pipeline.unrepeated_text(spark, single, path).checkpoint()
    assert left.dtypes == docs.dtypes and left.count() == single.count()
    assert left.filter(F.length("text") != F.col("n_chars")).isEmpty()
    packed = corpus_pipeline.training_sequences(spark, left, path)
    held = packed.select(F.explode("pieces").alias("p")).agg(F.sum("p.length")).first()[0]
    assert held == left.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    assert packed.filter(F.col("used") > F.col("capacity")).isEmpty()


def test_documents_without_labels_stay(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "one text", None, "a", 8), (2, "12 !", None, "a", 4), (3, None, "en", "a", None), (None, "été", None, "a", 3)]
    known = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, kind), "")
    assert sorted((r.text, r.lang) for r in known.collect()) == [("one text", None), ("été", None)]


def test_null_rows_and_repeated_ids(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, "en", None, None), (2, "one text", None, "a", 8), (2, "one text", "en", "a", 8), (None, "another text", "en", None, 12)]
    docs = spark.createDataFrame(rows, kind)
    known = corpus_pipeline.known_languages(spark, docs, "")
    assert sorted(r.text for r in known.collect()) == ["another text", "one text", "one text"]
    assert sorted(r.text for r in corpus_pipeline.one_of_each_group(spark, known, "").collect()) == ["another text", "one text"]


def test_a_shared_passage_of_fifty_words_goes(spark):
    # Made-up words; the passage has 51 of them and under 400 bytes. The line has 40 and stays.
    line = " ".join(f"lin{i:02}" for i in range(40))
    passage = " ".join(f"pas{i:02}" for i in range(51))
    own = [f"{line} " + " ".join(f"{name}{i}{name[0]}" for i in range(60)) for name in ("left", "right")]
    rows = [(i, f"{text} {passage}", "en", "a", len(text) + 1 + len(passage)) for i, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.unrepeated_text(spark, docs, "").collect()
    assert sorted((r.text.strip(), r.n_chars) for r in left) == sorted((text, len(text)) for text in own)
