"""Named jobs over stored tables; each takes the session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.html_wrappers import extract_main_text
from tablewright.llm.line_dedup import drop_boilerplate
from tablewright.llm.mixing import mixing_plan
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality_model import score_quality, train_quality_model
from tablewright.llm.quality_rules import quality_verdicts
from tablewright.llm.secret_scan import KINDS, scan_secrets
from tablewright.llm.sharding import shard_documents
from tablewright.llm.simhash import simhash_components
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.vector_dedup import near_vectors
from tablewright.sources.tables import read_table
from tablewright.sources.workspace import new_run_dir

HELD_OUT_FOLDS = 5
GOOD_SCORE = 0.3


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return simhash_components(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as compressed token ids and read back: place, length and checksum of each."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    n = (F.octet_length("ids") / 4).cast("bigint")
    return read_token_files(spark, path).select("doc_id", "start", n.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the labels of a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    plain = F.filter("spans", lambda x: x["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *map(of, KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture of sources takes of every document."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source", "finish")


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near vectors and its group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    found = quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.withColumnRenamed("id", "doc_id").drop("row")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, with shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
