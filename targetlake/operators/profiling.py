"""Profiling operators: distributed replacements for a notebook's look at raw
files.  Each works per table and column and returns a long-form DataFrame.

Groups that feed a per-group list are cut to a fixed size with a window group
limit before they are collected, so no group is gathered whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetlake.functions.columns import code_prefix, code_text, nan_to_null
from targetlake.operators.conform import unique_lookup


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dictionary_listing(dictionary: DataFrame, columns: Sequence[str] = ("rede", "serie")) -> DataFrame:
    """Distinct ``(id_tabela, nome_coluna, chave, valor)`` rows of the named
    columns; text compares exactly."""
    return (
        dictionary.where(F.col("nome_coluna").isin(list(columns)))
        .select("id_tabela", "nome_coluna", "chave", "valor")
        .distinct()
    )


def dictionary_summary(dictionary: DataFrame, samples: int = 5) -> DataFrame:
    """Per ``(id_tabela, nome_coluna)``: distinct keys, the first ``samples``
    distinct keys in binary order joined by ', ', and the least coverage."""
    scope = ["id_tabela", "nome_coluna"]
    stats = dictionary.groupBy(*scope).agg(
        F.count_distinct("chave").alias("qtd_chaves"), F.min("cobertura_temporal").alias("cobertura")
    )
    keys = dictionary.select(*scope, "chave").where(F.col("chave").isNotNull()).distinct()
    w = Window.partitionBy(*scope).orderBy(F.col("chave").asc())
    first = keys.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= samples)
    sample = first.groupBy(*scope).agg(
        F.array_join(F.sort_array(F.collect_list("chave")), ", ").alias("exemplo_chaves")
    )
    return stats.join(sample, scope, "left").select(
        *scope, F.col("qtd_chaves").cast("bigint"), "exemplo_chaves", "cobertura"
    )


def entities_per_parent(
    df: DataFrame,
    code: str,
    crosswalk: DataFrame,
    crosswalk_key: str = "ibge_code",
    crosswalk_value: str = "uf",
    prefix_length: int = 2,
) -> DataFrame:
    """Distinct entity codes per parent, largest first, with a total row last.

    Codes under prefixes the crosswalk does not know are left out.
    """
    dim = unique_lookup(crosswalk, crosswalk_key, crosswalk_value, "__k")
    codes = df.select(code_text(F.col(code)).alias("__code")).where(F.col("__code").isNotNull()).distinct()
    mapped = codes.join(F.broadcast(dim), code_prefix(F.col("__code"), prefix_length) == F.col("__k"), "inner")
    per_parent = mapped.groupBy(crosswalk_value).agg(F.count(F.lit(1)).alias("municipios"))
    total = per_parent.agg(F.coalesce(F.sum("municipios"), F.lit(0)).alias("municipios")).select(
        F.lit(None).cast("string").alias(crosswalk_value), "municipios", F.lit(1).alias("__total")
    )
    rows = per_parent.withColumn("__total", F.lit(0)).unionByName(total)
    w = Window.orderBy(F.col("__total").asc(), F.col("municipios").desc(), F.col(crosswalk_value).asc())
    return rows.select(
        F.row_number().over(w).cast("int").alias("posicao"),
        crosswalk_value,
        F.col("municipios").cast("bigint"),
    )


def period_coverage(tables: Mapping[str, DataFrame], period: str = "ano") -> DataFrame:
    """Per table and non-NULL period: rows, and the table's first, last and
    number of periods repeated on each row."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.where(F.col(period).isNotNull())
            .groupBy(period)
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(F.lit(name).alias("tabela"), F.col(period).cast("int").alias("ano"), "linhas")
        )
    per_year = _union(parts)
    w = Window.partitionBy("tabela")
    return per_year.select(
        "tabela",
        "ano",
        F.col("linhas").cast("bigint"),
        F.min("ano").over(w).cast("int").alias("primeiro"),
        F.max("ano").over(w).cast("int").alias("ultimo"),
        F.count("ano").over(w).cast("int").alias("qtd_anos"),
    )


def _long_values(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], cast: str) -> DataFrame:
    """``(tabela, coluna, valor)`` for the named columns of each table."""
    parts = []
    for name, (df, columns) in tables.items():
        present = [c for c in columns if c in df.columns]
        if not present:
            continue
        wide = df.select(*[F.col(c).cast(cast).alias(c) for c in present])
        parts.append(
            wide.unpivot([], present, "coluna", "valor").select(F.lit(name).alias("tabela"), "coluna", "valor")
        )
    return _union(parts)


def numeric_summary(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], digits: int = 2) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per column.

    NULL and NaN values are ignored.  Quartiles interpolate linearly between
    order statistics.  The exact percentile keeps one counter per distinct
    value of a column (not per row), with partial aggregation before the
    shuffle.  Doubles are rounded half to even.
    """
    long = _long_values(tables, "double").withColumn("valor", nan_to_null(F.col("valor")))
    long = long.where(F.col("valor").isNotNull())
    stats = long.groupBy("tabela", "coluna").agg(
        F.count("valor").alias("contagem"),
        F.avg("valor").alias("media"),
        F.stddev_samp("valor").alias("desvio"),
        F.min("valor").alias("minimo"),
        F.percentile(F.col("valor"), [0.25, 0.5, 0.75]).alias("__q"),
        F.max("valor").alias("maximo"),
    )
    def r(c: Column) -> Column:
        return F.bround(c, digits)

    return stats.select(
        "tabela",
        "coluna",
        F.col("contagem").cast("bigint"),
        r(F.col("media")).alias("media"),
        r(F.col("desvio")).alias("desvio"),
        r(F.col("minimo")).alias("minimo"),
        r(F.col("__q")[0]).alias("p25"),
        r(F.col("__q")[1]).alias("p50"),
        r(F.col("__q")[2]).alias("p75"),
        r(F.col("maximo")).alias("maximo"),
    )


def value_frequencies(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], top: int = 10) -> DataFrame:
    """The ``top`` most frequent values per column with their share of rows.

    NULL is a value here but not a distinct value.  Ties order by value, NULL
    last.  Counting is one partial aggregate; the top-k is a window group limit.
    """
    long = _long_values(tables, "string")
    counts = long.groupBy("tabela", "coluna", "valor").agg(F.count(F.lit(1)).alias("linhas"))
    per_column = counts.groupBy("tabela", "coluna").agg(
        F.sum("linhas").alias("__rows"), F.count("valor").alias("qtd_distintos")
    )
    w = Window.partitionBy("tabela", "coluna").orderBy(F.col("linhas").desc(), F.col("valor").asc_nulls_last())
    topk = counts.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= top)
    return topk.join(per_column, ["tabela", "coluna"]).select(
        "tabela",
        "coluna",
        F.col("posicao").cast("int"),
        "valor",
        F.col("linhas").cast("bigint"),
        (F.lit(100.0) * F.col("linhas") / F.col("__rows")).alias("percentual"),
        F.col("qtd_distintos").cast("bigint"),
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns per table, largest first, and a total row last."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("tabela"), "linhas", F.lit(len(df.columns)).alias("colunas")
        )
        for name, df in tables.items()
    ]
    shapes = _union(parts).withColumn("__total", F.lit(0))
    total = shapes.agg(F.sum("linhas").alias("linhas")).select(
        F.lit(None).cast("string").alias("tabela"), "linhas", F.lit(None).cast("int").alias("colunas"), F.lit(1).alias("__total")
    )
    w = Window.orderBy(F.col("__total").asc(), F.col("linhas").desc(), F.col("tabela").asc())
    return shapes.unionByName(total).select(
        F.row_number().over(w).cast("int").alias("posicao"),
        "tabela",
        F.col("linhas").cast("bigint"),
        F.col("colunas").cast("int"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: position, SQL type name and the least non-NULL value as text."""
    parts = []
    for name, df in tables.items():
        mins: list[Column] = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                c = nan_to_null(c)
            mins.append(F.min(c).cast("string").alias(f.name))
        row = df.agg(*mins)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        order = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
        meta = F.create_map(*[x for n in df.columns for x in (F.lit(n), F.lit(types[n]))])
        pos = F.create_map(*[x for n in df.columns for x in (F.lit(n), F.lit(order[n]))])
        parts.append(
            row.unpivot([], df.columns, "coluna", "exemplo").select(
                F.lit(name).alias("tabela"),
                F.element_at(pos, F.col("coluna")).cast("int").alias("ordem"),
                "coluna",
                F.element_at(meta, F.col("coluna")).alias("tipo"),
                "exemplo",
            )
        )
    return _union(parts)


def category_presence(dictionary: DataFrame, tables: Mapping[str, DataFrame], column: str = "rede") -> DataFrame:
    """Each declared category of ``column`` per table, with its row count and
    whether it occurs at all."""
    declared = (
        dictionary.where((F.col("nome_coluna") == column) & F.col("id_tabela").isin(list(tables)))
        .groupBy(F.col("id_tabela").alias("tabela"), "chave")
        .agg(F.max("valor").alias("valor"))
    )
    counts = _union(
        [
            df.groupBy(code_text(F.col(column)).alias("chave"))
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(F.lit(name).alias("tabela"), "chave", "linhas")
            for name, df in tables.items()
        ]
    )
    return declared.join(counts, ["tabela", "chave"], "left").select(
        "tabela",
        "chave",
        "valor",
        F.coalesce(F.col("linhas"), F.lit(0)).cast("bigint").alias("linhas"),
        (F.coalesce(F.col("linhas"), F.lit(0)) > 0).alias("presente"),
    )
