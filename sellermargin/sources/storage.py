"""Committing stored results with Spark's own writers only.

Stored results are never overwritten or deleted. A build writes its data to a new
folder first; only then is one row naming that folder appended to a small catalog
table next to it, through Spark's commit protocol. Readers go through the catalog, so
a folder whose build was interrupted is never read, and a result is replaced by
appending a newer catalog row.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellermargin.sources.conform import SchemaError

CATALOG_SCHEMA = "entry long, folder string, written_ms long"


def new_version_name() -> str:
    """A folder name that sorts after every earlier one: time in milliseconds, then a nonce."""
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def read_catalog(spark: SparkSession, catalog: str) -> DataFrame:
    """The committed entries of a catalog table (none when it was never written)."""
    try:
        return spark.read.schema(CATALOG_SCHEMA).parquet(catalog)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CATALOG_SCHEMA)


def commit_entry(spark: SparkSession, catalog: str, entry: int, folder: str) -> None:
    """Append one committed entry (such as a batch id) naming ``folder``."""
    commit_entries(spark, catalog, [entry], folder)


def commit_entries(spark: SparkSession, catalog: str, entries: Iterable[int], folder: str) -> None:
    """Append entries that all lie in ``folder``, in one file: all of them count or none."""
    now = int(time.time() * 1000)
    spark.createDataFrame([(int(entry), folder, now) for entry in entries], CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(catalog)


def committed_entries(spark: SparkSession, catalog: str) -> dict[int, str]:
    """Entry to folder; when an entry was committed twice, the first commit wins."""
    rows = (
        read_catalog(spark, catalog)
        .groupBy("entry")
        .agg(F.min_by("folder", "written_ms").alias("folder"))
        .collect()
    )
    return {int(row["entry"]): row["folder"] for row in rows}


def latest_folder(spark: SparkSession, catalog: str) -> str | None:
    """The most recently committed folder of a catalog, or None."""
    rows = read_catalog(spark, catalog).orderBy(F.col("written_ms").desc(), F.col("folder").desc()).limit(1).collect()
    return rows[0]["folder"] if rows else None


def is_single_file(spark: SparkSession, path: str, schema) -> bool:
    """Whether a Parquet table at ``path`` is one file rather than a folder of files.

    With the table's ``schema`` given, this only lists files; nothing is read.
    """
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("://")[-1])


def check_columns(spark: SparkSession, path: str, schema: StructType, table: str) -> None:
    """Fail when the Parquet files at ``path``, if there are any, lack a column of ``schema``."""
    try:
        present = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return
    missing = [name for name in schema.names if name not in present]
    if missing:
        raise SchemaError(f"{table}: missing columns {', '.join(missing)}")
