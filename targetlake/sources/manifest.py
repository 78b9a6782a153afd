"""Reconcile the files of a landing folder with the expected manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(arquivo, bytes)`` of the files directly in ``folder``.

    The binary-file source lists the folder on the cluster; only the path and
    length columns are selected, so no file content is read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("arquivo"), F.col("length").alias("bytes")
    )


def manifest_check(spark: SparkSession, folder: str, expected: Sequence[str], glob: str = "*") -> DataFrame:
    """One row per file name that is expected or found.

    ``esperado``: in the manifest; ``encontrado``: in the folder;
    ``tamanho_mb``: size in MB (bytes / 1,048,576), NULL when not found.
    Names compare exactly.
    """
    manifest = spark.createDataFrame([(n,) for n in expected], "arquivo string").distinct()
    found = list_files(spark, folder, glob)
    return (
        manifest.withColumn("esperado", F.lit(True))
        .join(found.withColumn("encontrado", F.lit(True)), "arquivo", "full_outer")
        .select(
            "arquivo",
            F.coalesce("esperado", F.lit(False)).alias("esperado"),
            F.coalesce("encontrado", F.lit(False)).alias("encontrado"),
            (F.col("bytes") / F.lit(float(BYTES_PER_MB))).alias("tamanho_mb"),
        )
    )
