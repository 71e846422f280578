"""Exact deduplication by progressive refinement, in Spark SQL functions alone.

Most texts differ from all others in length or in their first characters. One pass groups the
documents by length and beginning and marks the groups of two and more in a bitmap of fixed
size. Only documents whose bit is set have their whole text hashed and compared. Two groups
can share a bit; that costs a few needless hashes and changes no result.

Texts are equal when they are identical after each run of white space has become one space.
A NULL text is empty. Of equal texts the row with the smallest id stays (ids before NULL), and
of rows that repeat with the same id exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import mark_keys, read, stored

#: Characters of a text that count as its beginning.
PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _key(text: Column) -> Column:
    return F.xxhash64(F.length(text), F.substring(text, 1, PREFIX_CHARS))


def with_candidates(docs: DataFrame, text_column: str) -> DataFrame:
    """`docs` with `_text`, its normalised text, and `_shared`: other texts may equal it."""
    texts = docs.withColumn("_text", normalised(F.col(text_column)))
    groups = texts.select(_key(F.col("_text")).alias("key")).groupBy("key").count().where("count > 1")
    return mark_keys(texts, _key(F.col("_text")), groups.select("key"), "_shared")


def exact_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hash_all: bool = False
) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    keep_id is the id of the row that stays for this text and group_size the number of rows
    with it. text_sha256 is the hex digest of the normalised text; it is NULL for texts that
    were told apart without it, unless `hash_all` asks for all. Other columns are ignored.
    """
    rows = with_candidates(
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "text"
    ).select(
        "doc_id",
        "_shared",
        F.when(F.col("_shared") | F.lit(hash_all), F.sha2("_text", 256)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = stored(rows)
    groups = (
        rows.where("_shared")
        .groupBy("text_sha256")
        .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("_first"), F.count("*").alias("group_size"))
    )
    compared = (
        rows.where("_shared")
        .join(groups, "text_sha256")
        .select("doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size",
                (F.col("_first._row") == F.col("_row")).alias("kept"), "text_sha256")
    )
    alone = rows.where("not _shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    return compared.unionByName(alone)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns.

    Only texts that share length and beginning with another move between executors, and of a
    large group of copies each task sends on one row.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = with_candidates(rows, "text")
    order = Window.partitionBy("_hash").orderBy(F.col("id").asc_nulls_last())
    first = (
        marked.where("_shared")
        .withColumn("_hash", F.sha2("_text", 256))
        .withColumn("_rank", F.row_number().over(order))
        .where("_rank = 1")
    )
    return marked.where("not _shared").select("row.*").unionByName(first.select("row.*"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat the text of another, and the digest of every text."""
    return exact_groups(read(spark, tables, "documents"), hash_all=True)
