"""Reading the stored tables with their declared schemas.

A table folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Reads always apply the declared schema, so column pruning and filter
pushdown reach the Parquet scan and no schema is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerlog.schema import REQUEST_SCHEMA, TABLES


class SchemaMismatch(ValueError):
    """A stored file declares a column with a type other than the declared one."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known tables under ``root``, read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def _comparable(t: T.DataType) -> str:
    # Parquet timestamps may come back with or without a zone; both are instants.
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return t.simpleString()


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` when a file's column types differ from ``declared``.

    Only Parquet footers are read, those of every file, on the executors.  Spark would otherwise widen or cast some
    mismatched types silently.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        if "MERGE" not in str(exc).upper():
            raise
        raise SchemaMismatch(f"{path}: files disagree on a column's type: {str(exc).splitlines()[0]}") from exc
    found = {f.name: f.dataType for f in merged.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif _comparable(found[field.name]) != _comparable(field.dataType):
            problems.append(
                f"{field.name}: stored as {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def scan_requests(spark: SparkSession, path: str, schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """The stored request table, checked against and read with its declared schema."""
    check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
