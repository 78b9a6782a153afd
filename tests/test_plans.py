"""Plan shape: filters reach the scan, fixed lookups are broadcast, no Python
runs per row, and hot keys are pre-aggregated before the shuffle."""

import re

from targetlake.plans import literacy as L
from targetlake.plans import queries as Q
from targetlake.plans.lake import LiteracyLake
from targetlake.plans.pipeline import LakeLayout, build_silver, quality_checks, read_silver
from targetlake.sources.bronze import append_snapshot, latest_snapshot


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_filter_and_columns_reach_the_scans(spark, sf001):
    text = formatted(Q.worst_deficits(spark, sf001))
    assert "PushedFilters: [IsNotNull(ano), EqualTo(ano,2024)]" in text
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    results_scan = [s for s in scans if "media_portugues" in s and "serie" in s]
    assert results_scan and "proporcao_aluno_nivel_0" not in results_scan[0]


def test_lookups_are_broadcast_and_no_python_runs(spark, sf001):
    text = formatted(Q.dictionary_decode(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in text
    for name in ("dictionary_decode", "silver_municipio", "quality_report", "worst_deficits"):
        df = getattr(Q, name)(spark, sf001)
        p = formatted(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_pivot_pre_aggregates_before_the_shuffle(spark, sf001):
    gaps = LiteracyLake(spark, sf001).gold(L.GOLD_GAP_MUNICIPAL)
    text = formatted(gaps)
    assert "partial_avg" in text


def test_first_row_per_key_limits_before_the_shuffle(spark, sf001):
    text = formatted(Q.first_per_key(spark, sf001))
    assert "WindowGroupLimit" in text


def test_year_filter_on_stored_tables_prunes_partitions(spark, sf001, tmp_path):
    from targetlake.plans.pipeline import LakeLayout, build_silver, read_silver

    layout = LakeLayout(str(tmp_path / "lake"))
    build_silver(LiteracyLake(spark, sf001), layout, ["municipio"])
    text = formatted(read_silver(spark, layout, "municipio", [2024]))
    assert re.search(r"PartitionFilters: \[[^\]]*ano[^\]]*2024", text)


def test_the_latest_snapshot_opens_only_its_own_files(spark, tmp_path):
    path = str(tmp_path / "bronze")
    for ingest_id in ("a", "b"):
        rows = spark.createDataFrame([(2023, 1), (2024, 2)], "ano int, v int")
        append_snapshot(rows, path, ingest_id)
    text = formatted(latest_snapshot(spark.read.parquet(path)))
    filters = next(line for line in text.splitlines() if "PartitionFilters" in line)
    assert "2023" in filters and "= b" in filters and "Join" not in text


def test_quality_checks_scan_each_table_once(spark, sf001, tmp_path):
    layout = LakeLayout(str(tmp_path))
    build_silver(LiteracyLake(spark, sf001), layout)
    text = formatted(quality_checks({n: read_silver(spark, layout, n) for n in L.SILVER_TABLES}))
    assert len(set(re.findall(r"^\(\d+\) Scan parquet", text, re.M))) == len(L.SILVER_TABLES) and "InMemoryTableScan" not in text
