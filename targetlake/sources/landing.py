"""Landing zone access.

The landing zone holds one file (or folder) per table, named ``<table>.<fmt>``.
Tables are read lazily, so a later projection or filter reaches the scan as
column pruning and pushed filters.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from targetlake.sources.csv import read_csv


def landing_path(root: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{table}.{fmt}")


def read_landing(
    spark: SparkSession, root: str, table: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read one landing table.

    Parquet keeps its own types.  CSV is read under the declared ``schema``
    (header row, quoted fields, missing-value tokens as NULL), never inferred.
    """
    path = landing_path(root, table, fmt)
    if fmt == "csv":
        if schema is None:
            raise ValueError(f"a declared schema is needed to read landing CSV of {table}")
        return read_csv(spark, path, schema)
    return spark.read.format(fmt).load(path)


class Landing:
    """Lazy accessor for the tables of one landing folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        schemas: Mapping[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.schemas = dict(schemas or {})

    def __call__(self, table: str) -> DataFrame:
        return read_landing(self.spark, self.root, table, self.fmt, self.schemas.get(table))

    def path(self, table: str) -> str:
        return landing_path(self.root, table, self.fmt)
