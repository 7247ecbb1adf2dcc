"""Reading the raw feeds under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tavola.sources.schemas import ALL_FEEDS

# Widening a reader may apply when the file stores a narrower type than declared.
_WIDENINGS = {
    (T.ByteType, T.ShortType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType),
}


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or stores it as an incompatible type."""


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is present and readable."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        have = by_name.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif have != field.dataType and (type(have), type(field.dataType)) not in _WIDENINGS:
            problems.append(
                f"column {field.name} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_feed(
    spark: SparkSession, folder: str, name: str, *, validate: bool = False
) -> DataFrame:
    """Read one feed from ``folder`` with its declared schema.

    With ``validate`` the file's own schema is compared first (a footer read),
    so that a mismatch fails here rather than halfway through a job.
    """
    declared = ALL_FEEDS[name]
    path = feed_path(folder, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Feeds:
    """The raw feeds of one folder, read lazily by name (``feeds.customer_orders``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_FEEDS:
            raise AttributeError(name)
        return read_feed(self.spark, self.folder, name)
