"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables. Its result is written as Parquet and read
again before the next stage begins, so a lost executor never costs more than
the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.line_dedup import drop_boilerplate
from tablewright.llm.mixing import mix_documents
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality_rules import keep_good_documents
from tablewright.llm.simhash import drop_near_copies
from tablewright.sources.tables import read_table
from tablewright.sources.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    return drop_boilerplate(docs).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of all sources in their target proportions, repeated where a source falls short."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near copies", drop_copies),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
