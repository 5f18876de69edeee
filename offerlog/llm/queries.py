"""The operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``pages`` and ``embeddings`` as ``<name>.parquet``, reads the whole table
and returns the operator's whole result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlog.llm import (bpe, cross_polytope, exact_topk, language_id, lexical_search, mixing, rank_bpe, secret_scan, substring_dedup,
                          url_filter, vector_codes, warc)
from offerlog.session import work_dir

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ranks_file() -> str:
    """The merge ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written as WARC archives and read back by their headers."""
    path = work_dir(spark, "warc")
    warc.write_warc(_table(spark, sf_dir, "pages"), path)
    records = warc.read_warc(spark, path, "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long")
    number = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", F.replace("payload_digest", F.lit("sha1:"), F.lit("")).alias("payload_digest"),
                          "record_type", number("refers_to").alias("refers_to"))


def filtered_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for every page URL."""
    judged = url_filter.filter_urls(_table(spark, sf_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector."""
    return exact_topk.top_k(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5, scale=256)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    learned = language_id.learn(docs.where(~held_out))
    return language_id.predict(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every secret found in the documents."""
    return secret_scan.find_secrets(_table(spark, sf_dir, "documents"))


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector."""
    return cross_polytope.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents after removal of 50-word passages that an earlier document has."""
    kept = substring_dedup.remove_repeats(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents' token ids and of the text decoded from them."""
    ids = bpe.encode(_table(spark, sf_dir, "documents"), tokenizer_file())
    digests = F.struct("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    texts = bpe.decode(ids.select(digests.alias("key"), "ids"), tokenizer_file(), id_column="key")
    return texts.select("key.*", F.sha2("text", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def rank_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents' ids by merge rank and of the bytes decoded from them."""
    ids = rank_bpe.encode(_table(spark, sf_dir, "documents"), ranks_file())
    digests = F.struct("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    contents = rank_bpe.decode(ids.select(digests.alias("key"), "ids"), ranks_file(), id_column="key")
    return contents.select("key.*", F.sha2("content", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """16-byte codes of all vectors, their squared errors, and those errors summed over each label."""
    rows = _table(spark, sf_dir, "embeddings").select(F.struct("vec_id", "label").alias("row"), "embedding")
    codes, books = vector_codes.compress(rows, id_column="row")
    codes = codes.select("row.*", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(books.text().encode()).hexdigest()
    return codes.join(by_label, codes.label.eqNullSafe(by_label.of)).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
