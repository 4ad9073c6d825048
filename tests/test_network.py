"""Tests for loading the network topology and incident labels."""

from __future__ import annotations

from mastwatch.jobs import network
from mastwatch.operators import topology
from tests.support import (
    at,
    cell,
    populate_tables,
    make_df,
    make_incident,
    pairs,
    rows,
    site,
)


def build_feed_with_duplicates(records: list[dict]) -> list[dict]:
    """Build a change feed from the records in order, with each delivered twice."""
    return [
        {"change_id": i, "sent_ts": at(i), **record} for i, record in enumerate(records)
    ] * 2


def test_topology_upsert_enforces_constraints(spark, warehouse, either_join):
    populate_tables(
        warehouse,
        sites=[site("S1"), site("S0")],
        cells=[cell("C1", is_repeat_offender=True)],
    )
    records = [
        {"entity": "cell", **cell("C2", site_id="S2")},
        {"entity": "site", **site("S2", region="first")},
        {"entity": "site", **site("S2", region="second")},
        {"entity": "site", **site("S2", region="third", site_type="Urban")},
        {"entity": "site", **site("S3", latitude=None)},
        {"entity": "cell", **cell("C3", site_id="S3")},
        {"entity": "cell", **cell("C1", is_repeat_offender=None)},
        {"entity": "cell", **cell("C1", max_capacity_users=0)},
        {"entity": None, **cell("C4")},
    ]
    for _ in range(2):
        network.load_topology(
            warehouse,
            make_df(spark, "topology_feed", build_feed_with_duplicates(records)),
        )
        sites = pairs(warehouse.read("sites"), "site_id", "region")
        assert sites == {"S0": "North", "S1": "North", "S2": "second"}
        cells = pairs(
            warehouse.read("cells"), "cell_id", "site_id", "is_repeat_offender"
        )
        assert cells == {"C1": ("S1", False), "C2": ("S2", False)}
        assert pairs(warehouse.read("rejected_topology"), "change_id", "reason") == {
            3: "invalid site_type",
            4: "missing coordinates",
            5: "unknown site_id",
            7: "capacity must be above 0",
            8: "unknown entity",
        }


def test_incident_feed_applies_in_order_and_is_idempotent(spark, warehouse):
    populate_tables(
        warehouse, cells=[cell()], incidents=[make_incident("old", at(-9), None)]
    )

    def make_start_notice(incident_id, start_ts, **overrides):
        return {
            "change_kind": "started",
            **make_incident(incident_id, start_ts, None, **overrides),
        }

    def make_end_notice(incident_id, end_ts):
        return {"change_kind": "ended", "incident_id": incident_id, "end_ts": end_ts}

    notices = [
        make_end_notice("early end", at(50)),
        make_start_notice("early end", at(10)),
        make_start_notice("twice", at(20), cell_id="unknown"),
        make_start_notice("twice", at(21)),
        make_start_notice("twice", at(22)),
        make_end_notice("twice", at(90)),
        make_end_notice("twice", at(80)),
        make_end_notice("twice", None),
        make_start_notice("old", at(30)),
        make_end_notice("old", at(70)),
        make_end_notice("never started", at(60)),
        {**make_end_notice("old", at(99)), "change_kind": "ENDED"},
    ]
    for _ in range(2):
        network.record_incidents(
            warehouse,
            make_df(spark, "incident_feed", build_feed_with_duplicates(notices)),
        )
        labels = warehouse.read("incidents")
        assert pairs(labels, "incident_id", "start_ts", "end_ts", "created_ts") == {
            "early end": (at(10), None, at(1)),
            "twice": (at(21), at(80), at(3)),
            "old": (at(-9), at(70), at(0)),
        }
        assert pairs(warehouse.read("rejected_notices"), "change_id", "reason") == {
            2: "unknown cell_id",
            7: "missing end_ts",
            11: "unknown change_kind",
        }


def test_site_selection_filters_only_cell_options(spark):
    sites = make_df(
        spark, "sites", [site("S1"), site("S2"), site("S3", region="South")]
    )
    cells = make_df(spark, "cells", [cell(f"C{n}", site_id=f"S{n}") for n in (1, 2, 3)])
    options = topology.filter_options(
        sites, cells, regions=["North"], site_ids=["S2", "S3"]
    )
    assert sorted(tuple(row.values()) for row in rows(options)) == [
        ("cell_id", "C2", 1),
        ("region", "North", 1),
        ("region", "South", 2),
        ("site_id", "S1", 1),
        ("site_id", "S2", 2),
        ("technology", "5G", 1),
    ]
