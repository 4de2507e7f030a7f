"""Prepares a document corpus for training: each stage takes what the one before it kept.

``run`` applies the stages in order and writes each result, so a stage starts
from a table and not from the work of all earlier ones. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import new_run_dir, table_path
from jobsift.llm.decontamination import cut_passages
from jobsift.llm.language_id import UNDETERMINED, predict_language, train_on_documents
from jobsift.llm.line_dedup import drop_repeated_lines
from jobsift.llm.piece_encoding import encode_texts, model_path
from jobsift.llm.shingle_join import similar_components

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text_of(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills in ``lang`` from the text; documents in no language, such as those without letters, go.

    If too few documents have a ``lang`` to learn any language from, all with a letter stay, with ``lang`` as it is.
    """
    network = train_on_documents(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = predict_language(docs, network)
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines found in five or more documents from all but one; documents with nothing else go."""
    return _with_text_of(drop_repeated_lines(docs)).where(F.col("text").rlike(r"\S"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates (80 % of five-word shingles), the one with the smallest doc_id.

    Rows count one by one, also those that repeat a doc_id or have none. A row
    without doc_id is kept only if no row of its group has one. ``docs`` is a
    stored table, as rows are told apart by their place in it.
    """
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    groups = similar_components(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first).select("row")
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts."""
    return _with_text_of(cut_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))).where(F.col("text").rlike(r"\S"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, model_path()).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", identify_language),
    ("lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the encoded corpus."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
