"""Storage laws: partition overwrite, slice replacement, snapshots, CSV round trip."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetlake.sources import bronze, tables
from targetlake.sources.csv import read_csv, write_csv
from targetlake.sources.manifest import manifest_check

SCHEMA = T.StructType(
    [T.StructField("ano", T.IntegerType()), T.StructField("uf", T.StringType()), T.StructField("v", T.DoubleType())]
)


def rows(df):
    return sorted((r["ano"] or 0, r["uf"] or "", r["v"] if r["v"] is not None else -1.0) for r in df.collect())


def test_partition_overwrite_touches_only_written_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(2023, "AA", 1.0), (2024, "AA", 2.0), (2024, "BB", 3.0), (None, "AA", 9.0)], SCHEMA)
    s1 = tables.write_partitions(first, path, ("ano", "uf"))
    assert (s1.rows, s1.partitions) == (3, 3)  # the NULL-year row is not written
    second = spark.createDataFrame([(2024, "AA", 5.0)], SCHEMA)
    tables.write_partitions(second, path, ("ano", "uf"))
    tables.write_partitions(second, path, ("ano", "uf"))
    got = rows(tables.read_table(spark, path, SCHEMA))
    assert got == [(2023, "AA", 1.0), (2024, "AA", 5.0), (2024, "BB", 3.0)]
    assert tables.read_table(spark, path, SCHEMA, periods=[2030]).count() == 0


def test_optional_read_of_missing_table_is_empty(spark, tmp_path):
    df = tables.read_optional(spark, str(tmp_path / "nothing"), SCHEMA)
    assert df.count() == 0 and df.schema == SCHEMA


def test_replace_slice_from_itself_is_safe_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "national")
    base = spark.createDataFrame([(2024, "x", 1.0), (2023, "x", 2.0), (None, "x", 3.0)], SCHEMA)
    tables.write_partitions(base, path, (), mode="overwrite")
    for _ in range(2):
        stored = tables.read_table(spark, path, SCHEMA)
        new = stored.where(F.col("ano") == 2024).withColumn("v", F.lit(None).cast("double"))
        tables.replace_slice(spark, path, new, SCHEMA)
    back = tables.read_table(spark, path, SCHEMA).collect()
    assert [r["ano"] for r in back] == [2023, 2024, None]
    assert [r["v"] for r in back] == [2.0, None, 3.0]
    assert not [p for p in os.listdir(tmp_path) if "staging" in p]


def test_snapshots_append_and_latest_per_year(spark, tmp_path):
    path = str(tmp_path / "bronze")
    load1 = spark.createDataFrame([(2023, "AA", 1.0), (2024, "AA", 2.0), (2024, "BB", 3.0), (None, "CC", 4.0)], SCHEMA)
    t1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    i1, i2 = bronze.new_ingest_id(t1), bronze.new_ingest_id(t1 + dt.timedelta(seconds=1))
    assert i1 < i2
    bronze.append_snapshot(load1, path, i1, t1)
    first = sorted(map(str, spark.read.parquet(path).where(F.col("ingest_id") == i1).collect()))
    bronze.append_snapshot(load1.where((F.col("ano") == 2024) & (F.col("uf") == "AA")), path, i2, t1)
    snaps = spark.read.parquet(path)
    assert snaps.count() == 5
    assert sorted(map(str, snaps.where(F.col("ingest_id") == i1).collect())) == first
    latest = bronze.latest_snapshot(snaps)
    got = sorted((r["ano"] or 0, r["uf"], r["ingest_id"]) for r in latest.collect())
    assert got == [(0, "CC", i1), (2023, "AA", i1), (2024, "AA", i2)]


def test_csv_round_trip_with_awkward_text(spark, tmp_path):
    # Made-up rows: a comma, doubled quotes, a newline, a missing-value token.
    schema = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("n", T.IntegerType())]
    )
    data = [("a,b", 1.5, 1), ('say "hi"', float("nan"), None), ("line\nbreak", None, 3), ("plain", 2.0, 4)]
    df = spark.createDataFrame(data, schema)
    path = str(tmp_path / "csv")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, schema).collect()
    got = sorted((r["id"], r["x"], r["n"]) for r in back)
    assert got == sorted([("a,b", 1.5, 1), ('say "hi"', None, None), ("line\nbreak", None, 3), ("plain", 2.0, 4)])
    tokens = tmp_path / "tokens"
    tokens.mkdir()
    (tokens / "t.csv").write_text("id,x,n\nq,NA,N/A\nr,null,7\n", encoding="utf-8")
    got = sorted((r["id"], r["x"], r["n"]) for r in read_csv(spark, str(tokens), schema).collect())
    assert got == [("q", None, None), ("r", None, 7)]


def test_manifest_reconciliation(spark, tmp_path):
    for name, size in (("a.csv", 1024 * 1024), ("c.csv", 10)):
        (tmp_path / name).write_bytes(b"x" * size)
    got = {r["arquivo"]: r for r in manifest_check(spark, str(tmp_path), ["a.csv", "b.csv"], glob="*.csv").collect()}
    assert got["a.csv"]["esperado"] and got["a.csv"]["encontrado"] and got["a.csv"]["tamanho_mb"] == 1.0
    assert got["b.csv"]["esperado"] and not got["b.csv"]["encontrado"] and got["b.csv"]["tamanho_mb"] is None
    assert not got["c.csv"]["esperado"] and got["c.csv"]["encontrado"]


def test_publish_sees_partitions_written_later(spark, tmp_path):
    from targetlake.sources.catalog import publish

    path = str(tmp_path / "gold")
    tables.write_partitions(spark.createDataFrame([(2023, "AA", 1.0)], SCHEMA), path, ("ano", "uf"))
    spec = {"t": (path, SCHEMA, ("ano", "uf"))}
    first = publish(spark, "pub_test", str(tmp_path / "db"), spec).collect()[0]
    assert (first["linhas"], first["particoes"]) == (1, 1)
    tables.write_partitions(spark.createDataFrame([(2024, "BB", 2.0)], SCHEMA), path, ("ano", "uf"))
    again = publish(spark, "pub_test", str(tmp_path / "db"), spec).collect()[0]
    assert (again["linhas"], again["particoes"]) == (2, 2)
    assert spark.sql("SELECT sum(v) FROM pub_test.t WHERE ano = 2024").first()[0] == 2.0
    tables.write_partitions(spark.createDataFrame([(2025, "CC", 3.0)], SCHEMA), path, ("ano", "uf"), mode="overwrite")
    last = publish(spark, "pub_test", str(tmp_path / "db"), spec).collect()[0]  # the others are gone
    assert (last["linhas"], last["particoes"]) == (1, 1)


def test_csv_landing_ingests_like_parquet(spark, sf0001, tmp_path):
    from targetlake.plans import literacy as L
    from targetlake.plans.pipeline import LakeLayout, ingest_landing

    landing = tmp_path / "landing"
    for table in L.LANDING_TABLES:
        write_csv(spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")), str(landing / f"{table}.csv"))
    from_csv = {r["tabela"]: r for r in ingest_landing(spark, str(landing), LakeLayout(str(tmp_path / "a")), fmt="csv").collect()}
    from_parquet = {r["tabela"]: r for r in ingest_landing(spark, sf0001, LakeLayout(str(tmp_path / "b"))).collect()}
    assert all(r["status"] == "sucesso" for r in from_csv.values())
    for table in L.LANDING_TABLES:
        assert from_csv[table]["linhas"] == from_parquet[table]["linhas"]
        assert from_csv[table]["anos"] == from_parquet[table]["anos"]


def test_snapshots_are_written_without_sorting_by_period(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from targetlake.sources import bronze

    name, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), save(self, *a, **k)))
    df = spark.createDataFrame([(i, 2023 + i % 2) for i in range(10)], "id int, ano int")
    assert bronze.append_snapshot(df, str(tmp_path / "t"), "L1").rows == 10
    assert seen == [bronze.OPEN_FILES] and spark.conf.get(name) == before
