"""Correction events end to end: landing, quarantine, keyed upsert, and the
laws that replay, restart and any micro-batch split change nothing.

All event bodies below are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from targetlake.plans.lake import LiteracyLake
from targetlake.plans.pipeline import LakeLayout, build_silver, quality_checks, quarantine_summary, read_silver
from tests.fixtures import build

ARRIVAL0 = dt.datetime(2025, 2, 3, 12, 0, tzinfo=dt.timezone.utc)


def body(eid, code, rede, rate, ts, ano=2024):
    doc = {"evento_id": eid, "id_municipio": code, "ano": ano, "rede": rede,
           "taxa_alfabetizacao_atualizada": rate, "tipo_evento": "ATUALIZACAO", "timestamp_evento": ts}
    if ano is None:
        doc.pop("ano")
    return json.dumps(doc)


# Arrival order: e1, e2, e1 re-delivered, e3 (older event time), e4 (unknown
# prefix), a truncated body, e5 with a code sent as a JSON number.
EVENTS = [
    ("e1", body("e1", "1100001", 3, 90.0, "2025-02-01T10:00:00+00:00")),
    ("e2", body("e2", "1100002", 3, 66.0, "2025-02-01T10:01:00.5Z")),
    ("e1", body("e1", "1100001", 3, 90.0, "2025-02-01T10:00:00+00:00")),
    ("e3", body("e3", "1100001", 3, 45.0, "2025-02-01T09:00:00Z")),
    ("e4", body("e4", "9900004", 3, 50.0, "2025-02-01T10:02:00Z")),
    ("bad", '{"evento_id": "e9", "id_municipio": "11000'),
    ("e5", '{"evento_id": "e5", "id_municipio": 1200003, "ano": 2024, "rede": 2, '
           '"taxa_alfabetizacao_atualizada": null, "timestamp_evento": "2025-02-01T11:00:00Z"}'),
    ("e6", body("e6", "1100001", 7, 10.0, "2025-02-01T12:00:00Z")),
    ("e7", body("e7", "1100001", 3, 11.0, "2025-02-01T12:00:00Z", ano=None)),
]


def staging_rows():
    return [
        (f"streaming/staging/{k}.json", b, ARRIVAL0 + dt.timedelta(minutes=i)) for i, (k, b) in enumerate(EVENTS)
    ]


@pytest.fixture()
def t(spark):
    return build(spark)


def _lake_from(spark, t):
    """A lake over the in-memory test tables instead of a landing folder."""
    return LiteracyLake(spark, None, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), source=lambda name: t[name])


def silver_rows(spark, layout):
    return read_silver(spark, layout, "municipio").drop("data_ultima_atualizacao").collect()


def test_rebuilding_twice_leaves_one_quarantine(spark, t, tmp_path):
    layout = LakeLayout(str(tmp_path))
    seen = []
    for _ in range(2):
        build_silver(_lake_from(spark, t), layout, ["municipio"], replace=True)
        seen.append(sorted(map(str, quarantine_summary(spark, layout).collect())))
    assert seen[0] == seen[1] and seen[0]
