"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents for the
next one, with the columns of ``documents``; the last returns token ids.
``run`` writes every stage's result to the shared work area and continues
from there, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlog.llm import bpe, language_id, mixing, near_dedup, secret_scan
from offerlog.llm.queries import tokenizer_file
from offerlog.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a known language; correct the others' language."""
    found = language_id.predict(docs.withColumn("row", F.struct(*docs.columns)), language_id.learn(docs), id_column="row")
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0))
    return kept.select("row.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a ``row_key`` each, written once so that it never changes: several rows may share a doc_id or have none."""
    path = work_dir(spark, "rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest doc_id, rows without one last."""
    rows = _numbered(spark, docs)
    groups = near_dedup.near_duplicates(rows, id_column="row_key").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    first = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    rows = _numbered(spark, docs)
    mix = mixing.mix_sources(rows, id_column="row_key", draw=F.struct("doc_id", "text"))
    return mixing.materialise(rows, mix, id_column="row_key").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file()).select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
