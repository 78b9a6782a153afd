"""Data-quality operators.

Findings are returned as DataFrames and never raise, so a failing check cannot
stop a pipeline.  Checks over one table are fused into a single aggregate, so
a table is scanned once however many checks run on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetlake.functions.columns import code_prefix, code_text

KEYS_PER_TASK = 1_000_000  # keys a task compares when duplicates are counted


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> Column:
    """Aggregate: rows beyond the first per key, NULL key parts being equal.

    ``struct(keys)`` is never NULL, so rows whose keys hold NULLs still count
    as one distinct key each.
    """
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def null_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregates: one NULL-or-NaN count per column."""
    return [F.count_if(is_missing(df, c)).alias(c) for c in columns]


def long_report(
    row: DataFrame, labels: Mapping[str, tuple], label_names: Sequence[str], value: str
) -> DataFrame:
    """Turn a one-row aggregate into labelled rows.

    ``labels`` maps each aggregate column to the label values of its output
    row.  The result is a small, fixed number of rows per aggregate.
    """
    found = [
        F.struct(
            *[F.lit(v).cast("string").alias(n) for n, v in zip(label_names, vals)], F.col(col).cast("bigint").alias(value)
        )
        for col, vals in labels.items()
    ]
    return row.select(F.inline(F.array(*found)))


def duplicates_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: ``chave`` (key names joined by ',') and ``linhas_duplicadas``.

    The number of tasks follows the number of rows, so that each holds about as many keys
    at once, however large the table."""
    parts = []
    for name, (df, keys) in tables.items():
        rows = df.select(*keys)
        dealt = rows.repartition(rows.count() // KEYS_PER_TASK + 1, *keys)
        found = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).agg(F.coalesce(F.sum(F.col("__rows") - 1), F.lit(0)).alias("linhas_duplicadas"))
        parts.append(found.select(F.lit(name).alias("tabela"), F.lit(",".join(keys)).alias("chave"), "linhas_duplicadas"))
    return _union(parts)


def nulls_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table and named column: ``nulos`` = NULL or NaN rows (0 included)."""
    parts = []
    for name, (df, columns) in tables.items():
        row = df.agg(*null_counts(df, columns))
        parts.append(
            row.unpivot([], list(columns), "coluna", "nulos").select(
                F.lit(name).alias("tabela"), "coluna", F.col("nulos").cast("bigint")
            )
        )
    return _union(parts)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column with NULLs or NaNs: ``nulos`` and percent of the table's rows."""
    parts = []
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("__rows"), *null_counts(df, df.columns))
        parts.append(
            row.unpivot(["__rows"], list(df.columns), "coluna", "nulos")
            .where(F.col("nulos") > 0)
            .select(
                F.lit(name).alias("tabela"),
                "coluna",
                F.col("nulos").cast("bigint").alias("nulos"),
                (F.lit(100.0) * F.col("nulos") / F.col("__rows")).alias("percentual"),
            )
        )
    return _union(parts)


def decode_coverage(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], code_suffix: str = "_codigo") -> DataFrame:
    """Rows whose code is present but found no label, per decoded column.
    Columns without a ``<c>_codigo`` twin are skipped."""
    parts = []
    for name, (df, columns) in tables.items():
        present = [c for c in columns if f"{c}{code_suffix}" in df.columns and c in df.columns]
        if not present:
            continue
        row = df.agg(
            *[
                F.count_if(F.col(f"{c}{code_suffix}").isNotNull() & F.col(c).isNull()).alias(c)
                for c in present
            ]
        )
        parts.append(
            row.unpivot([], present, "coluna", "sem_traducao").select(
                F.lit(name).alias("tabela"), "coluna", F.col("sem_traducao").cast("bigint")
            )
        )
    return _union(parts)


def key_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], text_keys: Sequence[str] | None = None
) -> DataFrame:
    """Distinct key tuples (NULLs equal) tagged by the side(s) holding them.

    Key parts named in ``text_keys`` (all of them by default) compare as
    decimal text.  Both sides are unioned and grouped once, so the two set
    differences and the intersection come from a single shuffle.
    """
    as_text = set(keys if text_keys is None else text_keys)
    cols = [(code_text(F.col(k)) if k in as_text else F.col(k)).alias(k) for k in keys]
    tagged = left.select(*cols, F.lit(True).alias("__l"), F.lit(False).alias("__r")).unionByName(
        right.select(*cols, F.lit(False).alias("__l"), F.lit(True).alias("__r"))
    )
    return tagged.groupBy(*keys).agg(F.max("__l").alias("em_esquerda"), F.max("__r").alias("em_direita"))


def key_difference(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_label: str,
    right_label: str,
    text_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct keys present on one side only, labelled by ``lado``."""
    sides = key_sides(left, right, keys, text_keys)
    return sides.where(F.col("em_esquerda") != F.col("em_direita")).select(
        F.when(F.col("em_esquerda"), F.lit(left_label)).otherwise(F.lit(right_label)).alias("lado"), *keys
    )


def referential_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: distinct left keys missing on the right, and the reverse."""
    sides = key_sides(left, right, keys)
    return sides.agg(
        F.count_if(F.col("em_esquerda") & ~F.col("em_direita")).alias("sem_meta_correspondente"),
        F.count_if(F.col("em_direita") & ~F.col("em_esquerda")).alias("sem_resultado_correspondente"),
    )


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL codes on both sides, left only and right only."""
    sides = key_sides(left.where(F.col(key).isNotNull()), right.where(F.col(key).isNotNull()), [key])
    return sides.agg(
        F.count_if(F.col("em_esquerda") & F.col("em_direita")).alias("em_ambos"),
        F.count_if(F.col("em_esquerda") & ~F.col("em_direita")).alias("so_resultado"),
        F.count_if(F.col("em_direita") & ~F.col("em_esquerda")).alias("so_meta"),
    )


def code_lengths(tables: Mapping[str, tuple[DataFrame, str]], expected: int = 7) -> DataFrame:
    """Histogram of code text lengths per table; any other length is an error."""
    parts = []
    for name, (df, col) in tables.items():
        parts.append(
            df.select(F.length(code_text(F.col(col))).alias("comprimento"))
            .where(F.col("comprimento").isNotNull())
            .groupBy("comprimento")
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(
                F.lit(name).alias("tabela"),
                F.col("comprimento").cast("int"),
                "linhas",
                (F.col("comprimento") != F.lit(expected)).alias("erro"),
            )
        )
    return _union(parts)


def invalid_prefixes(
    tables: Mapping[str, tuple[DataFrame, str]],
    crosswalk: DataFrame,
    crosswalk_key: str = "ibge_code",
    prefix_length: int = 2,
) -> DataFrame:
    """Code prefixes the crosswalk does not know: rows and distinct codes each."""
    known = crosswalk.select(F.col(crosswalk_key).alias("prefixo")).where(F.col("prefixo").isNotNull()).distinct()
    parts = []
    for name, (df, col) in tables.items():
        codes = df.select(code_text(F.col(col)).alias("__code")).where(F.col("__code").isNotNull())
        agg = codes.groupBy(code_prefix(F.col("__code"), prefix_length).alias("prefixo")).agg(
            F.count(F.lit(1)).alias("linhas"), F.count_distinct("__code").alias("municipios")
        )
        parts.append(
            agg.join(F.broadcast(known), agg["prefixo"].eqNullSafe(known["prefixo"]), "left_anti").select(
                F.lit(name).alias("tabela"), F.col("prefixo").cast("int"), "linhas", "municipios"
            )
        )
    return _union(parts)


def crosswalk_audit(crosswalk: DataFrame, code: str, name: str, fact_codes: Sequence[DataFrame], expected_length: int = 7) -> DataFrame:
    """One row auditing a name crosswalk against the codes facts use.

    ``linhas``, ``codigos_duplicados`` (rows beyond the first per code),
    ``comprimento_invalido``, ``nao_usados`` (crosswalk codes no fact uses) and
    ``sem_nome`` (fact codes with no named crosswalk row).  Crosswalk rows and
    fact codes are grouped by code once; the five figures come from that one
    grouping.
    """
    cw = crosswalk.select(
        code_text(F.col(code)).alias("__code"),
        F.lit(1).alias("__cw"),
        F.col(name).isNotNull().alias("__named"),
        F.lit(False).alias("__fact"),
    )
    facts = _union([f.select(code_text(F.col(f.columns[0])).alias("__code")) for f in fact_codes])
    facts = facts.where(F.col("__code").isNotNull()).select(
        "__code", F.lit(0).alias("__cw"), F.lit(False).alias("__named"), F.lit(True).alias("__fact")
    )
    per_code = cw.unionByName(facts).groupBy("__code").agg(
        F.sum("__cw").alias("cw_rows"), F.max("__named").alias("named"), F.max("__fact").alias("fact")
    )
    bad_length = F.coalesce(F.length("__code") != F.lit(expected_length), F.lit(True))
    return per_code.agg(
        F.coalesce(F.sum("cw_rows"), F.lit(0)).cast("bigint").alias("linhas"),
        F.coalesce(F.sum(F.when(F.col("cw_rows") > 0, F.col("cw_rows") - 1)), F.lit(0)).cast("bigint").alias("codigos_duplicados"),
        F.coalesce(F.sum(F.when(bad_length, F.col("cw_rows"))), F.lit(0)).cast("bigint").alias("comprimento_invalido"),
        F.count_if((F.col("cw_rows") > 0) & ~F.col("fact") & F.col("__code").isNotNull()).cast("bigint").alias("nao_usados"),
        F.count_if(F.col("fact") & ~F.col("named")).cast("bigint").alias("sem_nome"),
    )


def metadata_coverage(dictionary: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which table columns have dictionary entries, and which dictionary scopes
    name a column no table has."""
    spark = dictionary.sparkSession
    rows = [(t, c) for t, df in tables.items() for c in df.columns]
    columns = spark.createDataFrame(rows, "tabela string, coluna string").withColumn("coluna_existe", F.lit(True))
    scopes = (
        dictionary.select(F.col("id_tabela").alias("tabela"), F.col("nome_coluna").alias("coluna"))
        .distinct()
        .withColumn("tem_dicionario", F.lit(True))
    )
    return columns.join(scopes, ["tabela", "coluna"], "full_outer").select(
        "tabela",
        "coluna",
        F.coalesce("coluna_existe", F.lit(False)).alias("coluna_existe"),
        F.coalesce("tem_dicionario", F.lit(False)).alias("tem_dicionario"),
    )


def orphan_rows(df: DataFrame, keys: Sequence[str], segment: str, expected) -> DataFrame:
    """Every row of keys (non-NULL parts) that have no row of the expected segment."""
    keyed = df.where(F.lit(True) if not keys else _all_not_null(keys))
    have = keyed.groupBy(*keys).agg(F.max(F.coalesce(F.col(segment) == F.lit(expected), F.lit(False))).alias("__has"))
    orphans = have.where(~F.col("__has")).drop("__has")
    return keyed.join(orphans, list(keys), "left_semi")


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
