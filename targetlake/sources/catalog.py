"""Publish stored tables to the SQL catalog as external Parquet tables.

Tables get fixed schemas and partition columns, then their partitions are
discovered from the folders, so ``spark.sql`` sees every written row.
Publishing again is harmless: tables are created only if missing and
partition discovery only adds what is new.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def publish_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create (if missing) an external Parquet table and bring its partitions up to date: new ones
    are added, and those without a folder are dropped."""
    name = f"`{database}`.`{table}`"
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING parquet{parts} LOCATION '{location}'"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    else:
        spark.sql(f"REFRESH TABLE {name}")


def publish(
    spark: SparkSession,
    database: str,
    database_location: str,
    tables: Mapping[str, tuple[str, T.StructType, Sequence[str]]],
) -> DataFrame:
    """Register a database and its tables; report rows (through SQL) and
    partitions the catalog lists, per table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location}'")
    for table, (location, schema, parts) in tables.items():
        publish_table(spark, database, table, location, schema, parts)
    rows = []
    for table, (_, _, parts) in tables.items():
        n_parts = spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").count() if parts else 0
        rows.append(
            spark.sql(f"SELECT count(*) AS linhas FROM `{database}`.`{table}`").select(
                F.lit(table).alias("tabela"), F.col("linhas").cast("bigint"), F.lit(n_parts).cast("bigint").alias("particoes")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
