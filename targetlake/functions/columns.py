"""Column-level building blocks.

All of these return ``Column`` expressions built from Spark's own functions, so
they stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN replaced by SQL NULL.

    Spark keeps NaN as an ordinary, non-null value; the lake treats a missing
    measurement as NULL whatever its source encoding.
    """
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def nulls_as_nan_free(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column, keeping the order."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def code_text(c: str | Column) -> Column:
    """A code as its decimal text: integers lose no digits and gain no ``.0``."""
    return _col(c).cast("string")


def code_prefix(c: str | Column, length: int = 2) -> Column:
    """The first ``length`` characters of a code's text, read as an integer.

    Returns NULL for NULL codes and for prefixes that are not digits.
    """
    return F.substring(code_text(c), 1, length).try_cast("int")


def own_period_value(
    period: str | Column, columns: Mapping[int, str]
) -> Column:
    """Pick, per row, the value of the column that belongs to the row's period.

    ``columns`` maps a period (such as a year) to the column holding the value
    for that period.  The lookup is a literal map built per row and read with
    ``try_element_at``; a period with no column gives NULL.  No join, no UDF.
    """
    pairs: list[Column] = []
    for key, name in sorted(columns.items()):
        pairs += [F.lit(int(key)), F.col(name)]
    return F.try_element_at(F.create_map(*pairs), _col(period))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map text values through a fixed literal map; other values give NULL."""
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def iso_text(c: str | Column) -> Column:
    """A timestamp as ISO-8601 text in the session time zone, e.g.
    ``2025-02-03T01:18:47.731021+00:00``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def all_null(columns: Iterable[str | Column]) -> Column:
    """True when every one of ``columns`` is NULL."""
    cond = None
    for c in columns:
        term = _col(c).isNull()
        cond = term if cond is None else (cond & term)
    return F.lit(True) if cond is None else cond
