"""Columns and roles whose names clash with the operators' own. All texts are made up for the tests."""

from pyspark.sql import functions as F

from changeflow.llm import chat, quality, suffix_dedup


def test_quality_keeps_columns_named_like_its_own(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "source", "lang", "text")
    model = quality.fit(docs, spark.read.parquet(f"{data_root}/sf0.001/labels.parquet"))
    named = docs.withColumn("site", F.lit("mine")).withColumn("place", F.lit(7)).withColumn("a.b", F.lit(1))
    found = quality.score_documents(named, model)
    assert found.columns == [*named.columns, "verdict"]
    assert found.select("site", "place").distinct().collect() == [("mine", 7)]
    want = quality.score_documents(docs, model).select("doc_id", "verdict.keep")
    assert found.select("doc_id", "verdict.keep").exceptAll(want).count() == 0


def test_new_columns_replace_old_ones(spark):
    docs = spark.createDataFrame([(1, "a" * 300, "old", 5), (2, "b", "old", 5)], "doc_id long, text string, kept string, spans int")
    found = suffix_dedup.find_repeated_passages(docs).orderBy("doc_id")
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
    assert [bytes(r.kept) for r in found.collect()] == [b"", b"b"]


def test_roles_with_control_signs(spark):
    rows = [(1, k, role, text) for k, (role, text) in enumerate([("a|>b", "hi"), ("|", "|>"), ("<|x|>", "\\|"), ("\\|\\", "<|end|>")])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat.read_turns(chat.chat_windows(turns)).select(F.explode("turns")).select("col.*").collect()
    assert [tuple(r) for r in read] == [r[2:] for r in rows]
