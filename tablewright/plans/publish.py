"""All-or-nothing publishing of a set of tables as one version.

Parquet has no multi-table transaction. Each run writes every table into a
fresh version folder and writes the version's manifest last; readers take the
newest version that has a manifest. A run that fails midway leaves no
manifest, so readers keep seeing the previous version, and a rerun simply
writes a new complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_if_there
from tablewright.sources.workspace import new_version_name

MANIFEST = "_manifest"


def publish_version(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], extra: dict | None = None, partition_by: tuple[str, ...] = (),
    note_nulls: bool = False,
) -> str:
    """Write ``tables`` under a new version of ``root``, in folders by ``partition_by``; return the version path.

    Row counts are observed while each table is written (one pass per table,
    no re-read); the manifest, one row per table, is written last. With
    ``note_nulls`` it lists the columns that hold a NULL as ``null_columns``.
    """
    version = f"{root.rstrip('/')}/{new_version_name()}"
    counts = []
    for name, df in tables.items():
        seen = Observation(f"publish_{name}")
        nulls = {f"null:{c}": c for c in df.columns} if note_nulls else {}
        figures = [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(k) for k, c in nulls.items()]]
        df.observe(seen, *figures).write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{version}/{name}")
        counts.append((name, int(seen.get["rows"]), [c for k, c in nulls.items() if seen.get[k]]))
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint, null_columns array<string>").withColumn(
        "version", F.lit(version)
    )
    if not note_nulls:
        manifest = manifest.drop("null_columns")
    for k, v in (extra or {}).items():
        manifest = manifest.withColumn(k, F.lit(v))
    manifest.coalesce(1).write.mode("errorifexists").json(f"{version}/{MANIFEST}")
    return version


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """The versions of ``root`` that have a manifest, oldest first."""
    found = read_if_there(spark.read.schema("version string").format("json"), f"{root.rstrip('/')}/*/{MANIFEST}")
    return [] if found is None else sorted(r["version"] for r in found.distinct().collect())


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version of ``root`` whose manifest is complete, or None."""
    return max(complete_versions(spark, root), default=None)


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{version}/{name}")


def manifest_of(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.json(f"{version}/{MANIFEST}")
