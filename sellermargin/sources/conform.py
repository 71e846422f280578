"""Load a source with its declared schema, and fail loudly when it does not fit.

A source column that already has the declared type passes untouched, so the usual
Parquet path costs nothing. Any other column is cast, and every cast that would lose
information (an amount with more decimals than declared, text that is not a number or
a time, a number too wide) raises an error naming the table and column when the row
is read. Nothing is rounded or dropped silently. Integral ids stay integral, because
turning them into text would change how the ledger sorts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.errors import AnalysisException


# Text of a time that a zone or an offset follows.
ZONED_TEXT = r"\d[T ]\s*\d{1,2}(:\d{1,2}){0,2}(\.\d*)?\s*[A-Za-z+-]"


class SchemaError(ValueError):
    """A source does not match the declared schema of its table."""


def _checked_cast(source: Column, source_type: DataType, target: DataType, label: str) -> Column:
    """Cast ``source`` to ``target``; a value that does not survive the cast raises."""
    cast = source.try_cast(target)
    if isinstance(target, DecimalType) and isinstance(source_type, NumericType):
        lost = source.isNotNull() & (cast.isNull() | (cast != source))
    elif isinstance(target, DecimalType) and isinstance(source_type, StringType):
        exact = source.try_cast(DecimalType(38, 18))
        lost = source.isNotNull() & (cast.isNull() | exact.isNull() | (cast != exact))
    elif isinstance(target, TimestampNTZType) and isinstance(source_type, TimestampType):
        # A zoned instant becomes wall-clock time in the session's zone.
        return source.cast(target)
    elif isinstance(target, TimestampNTZType) and isinstance(source_type, StringType):
        # The cast would drop the zone and keep another time than the text means.
        lost = source.isNotNull() & (cast.isNull() | source.rlike(ZONED_TEXT))
    else:
        lost = source.isNotNull() & cast.isNull()
    message = F.lit(f"{label}: value not representable as {target.simpleString()}: ")
    return F.when(lost, F.raise_error(F.concat(message, source.cast("string")))).otherwise(cast)


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` in declared order.

    Missing columns and types that cannot be cast at all fail at once; values that
    would change in the cast fail when read. Extra source columns are dropped.
    """
    present = {field.name: field.dataType for field in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaError(f"{table}: missing column {field.name!r}")
        source_type = present[field.name]
        source = F.col(f"`{field.name}`")
        if source_type == field.dataType:
            columns.append(source)
        elif isinstance(field.dataType, StringType) and isinstance(source_type, IntegralType):
            columns.append(source)
        else:
            label = f"{table}.{field.name}"
            column = _checked_cast(source, source_type, field.dataType, label).alias(field.name)
            try:
                df.select(column).schema
            except AnalysisException as exc:
                raise SchemaError(
                    f"{table}: column {field.name!r} of type {source_type.simpleString()} "
                    f"cannot be cast to {field.dataType.simpleString()}"
                ) from exc
            columns.append(column)
    return df.select(*columns)


def check_unique(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` repeats in a small lookup table (an eager, bounded check)."""
    check_unique_keys([(df, key, table)])


def check_unique_keys(checks) -> None:
    """Fail when a key repeats in any of the given small lookup tables.

    ``checks`` holds (DataFrame, key column, table name) triples; one small query looks
    at all of them and returns at most a few repeated values per table.
    """
    found = None
    for df, key, table in checks:
        repeated = (
            df.groupBy(F.col(key).cast("string").alias("value"))
            .count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table"), F.lit(key).alias("key"), "value")
            .limit(5)
        )
        found = repeated if found is None else found.unionByName(repeated)
    rows = found.collect() if found is not None else []
    if rows:
        first = rows[0]
        values = ", ".join(repr(row["value"]) for row in rows if row["table"] == first["table"])
        raise SchemaError(f"{first['table']}: {first['key']} repeats: {values}")
