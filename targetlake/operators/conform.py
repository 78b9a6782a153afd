"""Conforming operators: stamps, type conforming, dictionary decoding,
crosswalk lookups, first-row-per-key and union by name.

Lookups are joined as one-row-per-key dimensions, so a lookup never multiplies
fact rows.  Fixed-size lookups (a code dictionary, a state crosswalk) are
broadcast; lookups that grow with the data are left to the planner, which
broadcasts them only while they stay under the broadcast threshold and falls
back to a shuffle join beyond it (adaptive execution re-checks at run time).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetlake.functions.columns import code_prefix, code_text, nulls_as_nan_free


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """The run clock: the given time, or now in UTC."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts


def stamp_lineage(
    df: DataFrame,
    run_ts: dt.datetime | None = None,
    source: str | None = None,
    ingest_column: str | None = "data_ingestao_datalake",
    source_column: str = "origem_ultimo_valor",
    updated_column: str = "data_ultima_atualizacao",
) -> DataFrame:
    """Add ingestion and provenance stamps, constant over the output.

    ``ingest_column`` gets the run time; with ``source`` set, ``source_column``
    gets that label and ``updated_column`` the run time too.  The clock is a
    parameter so that runs are reproducible.
    """
    ts = F.lit(run_timestamp(run_ts)).cast("timestamp")
    out = df
    if ingest_column:
        out = out.withColumn(ingest_column, ts)
    if source is not None:
        out = out.withColumns({source_column: F.lit(source), updated_column: ts})
    return out


def conform_types(df: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """Conform raw columns to the declared storage types.

    Codes named in ``text_columns`` become their decimal text; every NaN in a
    floating column becomes NULL; all other columns keep their type and order.
    """
    out = nulls_as_nan_free(df)
    present = set(out.columns)
    return out.withColumns({c: code_text(c) for c in text_columns if c in present})


def dictionary_scope(dictionary: DataFrame, table: str, column: str) -> DataFrame:
    """One row per key of a dictionary scope: ``(chave, valor)`` where ``valor``
    is the greatest label declared for the key (binary order)."""
    return (
        dictionary.where((F.col("id_tabela") == table) & (F.col("nome_coluna") == column))
        .groupBy("chave")
        .agg(F.max("valor").alias("valor"))
    )


def decode_columns(
    df: DataFrame,
    dictionary: DataFrame,
    table: str,
    columns: Sequence[str],
    code_suffix: str = "_codigo",
) -> DataFrame:
    """Replace coded columns by their labels from a generic code dictionary.

    The dictionary holds ``(id_tabela, nome_coluna, chave, valor)``; a code
    matches when its decimal text equals ``chave`` within the scope
    ``(table, column)``; the greatest label wins when a key repeats.  The code
    moves to ``<column><code_suffix>`` right after the label.  Unknown and
    NULL codes give a NULL label.

    The dictionary is reduced once for all requested columns (one small
    aggregate whose shuffle every column's lookup reuses) and each column's
    scope is broadcast, so the fact rows are never shuffled.
    """
    order: list[str] = []
    for name in df.columns:
        order.append(name)
        if name in columns:
            order.append(f"{name}{code_suffix}")
    scopes = (
        dictionary.where((F.col("id_tabela") == table) & F.col("nome_coluna").isin(list(columns)))
        .groupBy("nome_coluna", "chave")
        .agg(F.max("valor").alias("valor"))
    )
    out = df
    for c in columns:
        key, label = f"__key_{c}", f"__label_{c}"
        scope = scopes.where(F.col("nome_coluna") == c).select(
            F.col("chave").alias(key), F.col("valor").alias(label)
        )
        out = (
            out.withColumnRenamed(c, f"{c}{code_suffix}")
            .join(F.broadcast(scope), code_text(F.col(f"{c}{code_suffix}")) == F.col(key), "left")
            .withColumnRenamed(label, c)
            .drop(key)
        )
    return out.select(*order)


def unique_lookup(
    lookup: DataFrame, key: str | Column, value: str, key_alias: str, unique: bool = False
) -> DataFrame:
    """One row per key of a crosswalk: the greatest non-NULL value per key.

    With ``unique`` the crosswalk is known to hold each key once and is only
    projected, saving an aggregate.
    """
    projected = lookup.select(F.col(key).alias(key_alias) if isinstance(key, str) else key.alias(key_alias), value)
    projected = projected.where(F.col(key_alias).isNotNull())
    if unique:
        return projected
    return projected.groupBy(key_alias).agg(F.max(value).alias(value))


def attach_prefix_lookup(
    df: DataFrame,
    code_column: str,
    crosswalk: DataFrame,
    crosswalk_key: str,
    crosswalk_value: str,
    output: str,
    prefix_length: int = 2,
    unique: bool = True,
) -> DataFrame:
    """Attach a parent attribute found from the leading digits of a code.

    The first ``prefix_length`` characters of the code's text, read as an
    integer, are matched to ``crosswalk_key``.  Unmatched codes get NULL.  The
    crosswalk is a small fixed dimension holding each key once (``unique``;
    pass False to reduce it to one row per key first) and is broadcast, so a
    hot code never concentrates in one shuffle partition.
    """
    key = "__prefix_key"
    dim = unique_lookup(crosswalk, crosswalk_key, crosswalk_value, key, unique).withColumnRenamed(
        crosswalk_value, output
    )
    return df.join(
        F.broadcast(dim), code_prefix(F.col(code_column), prefix_length) == F.col(key), "left"
    ).drop(key)


def attach_names(
    df: DataFrame,
    code_column: str,
    crosswalk: DataFrame,
    crosswalk_code: str,
    crosswalk_name: str,
    output: str | None = None,
) -> DataFrame:
    """Attach a name from a crosswalk whose code may have another type.

    Codes compare as decimal text.  The crosswalk is reduced to the greatest
    non-NULL name per code first, so repeated codes never multiply rows.  The
    crosswalk grows with the data, so the join strategy is left to the planner.
    """
    output = output or crosswalk_name
    key = "__name_key"
    dim = unique_lookup(crosswalk, code_text(F.col(crosswalk_code)), crosswalk_name, key)
    dim = dim.withColumnRenamed(crosswalk_name, output)
    return df.join(dim, code_text(F.col(code_column)) == F.col(key), "left").drop(key)


def order_spec(order: Sequence[str | Column]) -> list[Column]:
    """Ascending, NULLs-last sort expressions for plain column names."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep exactly one row per key: the first by an explicit order.

    Plain names in ``order`` sort ascending with NULLs last; pass Column sort
    expressions for other directions.  A NULL key part is an ordinary value.
    Spark plans ``row_number() = 1`` as a window group limit, so each task
    keeps only its own best row per key before the shuffle.
    """
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order_spec(order))
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column a frame lacks
    is NULL on its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def segment_filter(
    df: DataFrame,
    equals: dict[str, object] | None = None,
    members: dict[str, Sequence[object]] | None = None,
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Keep rows where each ``equals`` column equals its value, each ``members``
    column is in its set (NULL never matches) and each ``not_null`` column has
    a value.  The predicates reach the scan as pushed filters."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (members or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
