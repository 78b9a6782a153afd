"""Landing CSV files: header row, comma separated, quotes doubled inside
quoted fields, NULL as an empty field and NaN as ``NaN``.

Reading never infers types.  Every field is read as text and then conformed to
the declared schema, so the usual missing-value tokens become NULL in numeric
fields and a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetlake.functions.columns import nan_to_null

# Text that means "no value" in a numeric landing field.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read landing CSV under a declared schema.

    Numeric fields holding a missing-value token (or NaN) become NULL; text
    fields keep their exact text (an empty field is NULL).
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(as_text).csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name))
            continue
        value = F.when(F.trim(c).isin(list(missing_tokens)), F.lit(None)).otherwise(F.trim(c))
        typed = value.try_cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            typed = nan_to_null(typed)
        out.append(typed.alias(f.name))
    return raw.select(*out)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write landing-style CSV (header, quoted when needed, NULL as empty)."""
    data = df.coalesce(1) if single_file else df
    data.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}).option(
        "nanValue", "NaN"
    ).options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
