"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them
with its decisions applied: unfit documents are gone, one of each group of near
copies stays, passages that repeat are cut out, credentials are masked. The
last stage packs what is left into sequences of tokens.

All stages take ``documents`` (doc_id, text, lang, source, n_chars) with nulls
in any column, repeated rows, empty texts and further columns, which pass
through. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import save
from changeflow.llm.encoding import default_tokenizer
from changeflow.llm.jaccard_join import similarity_classes
from changeflow.llm.packing import pack_documents
from changeflow.llm.quality import fit, score_documents
from changeflow.llm.secrets import scan_secrets
from changeflow.llm.suffix_dedup import find_repeated_passages


def _free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name


def _with_text(df: DataFrame, text: str, like: DataFrame) -> DataFrame:
    """The columns of ``like``, in its order, with a new text and its length."""
    df = df.withColumn("text", F.col(text))
    return df.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else f"`{c}`" for c in like.columns))


def keep_fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents, as learnt from the table ``labels``."""
    verdict = _free_name(docs, "verdict")
    if verdict != "verdict":
        docs = docs.withColumnRenamed("verdict", verdict)
    scored = score_documents(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    kept = scored.where("verdict.keep").drop("verdict")
    return kept.withColumnRenamed(verdict, "verdict") if verdict != "verdict" else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: five-word runs, four fifths of them shared."""
    row = _free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))  # repeated ids may carry different texts
    classes = similarity_classes(keyed, words=5, percent=80, id_col=row)
    first = classes.where("id = class_id").select(F.col("id").alias(row)).distinct()
    return keyed.join(first, row, "left_semi").dropDuplicates([row]).drop(row)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out every 200 bytes that occur twice; what a cut leaves of a character goes too."""
    names = {c: f"c{k}" for k, c in enumerate(docs.columns)}
    found = find_repeated_passages(docs.withColumnsRenamed(names), 200, names["doc_id"], names["text"])
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    found = found.withColumn(names["text"], F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string")))
    restored = found.select(*(F.col(n).alias(c) for c, n in names.items()))
    return _with_text(restored, "text", docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential by ``[secret]``."""
    names = {c: f"c{k}" for k, c in enumerate(docs.columns)}
    found = scan_secrets(docs.withColumnsRenamed(names), names["text"]).withColumn(names["text"], F.col("redacted"))
    return _with_text(found.select(*(F.col(n).alias(c) for c, n in names.items())), "text", docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_fit_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
