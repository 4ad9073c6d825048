"""Test skew-handling operators against brute-force implementations on random data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from mastwatch.operators import (
    cooldowns,
    evaluation,
    features,
    incidents,
    joins,
    rollups,
    timeline,
)
from mastwatch.operators.quantiles import bracketed_percentile
from mastwatch.operators.ranking import number_rows
from mastwatch.settings import AlertPolicy
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_incident,
    make_measurement,
    pairs,
    rows,
    score,
    setting,
)


def random_keys(seed: int, count: int = 600) -> list[tuple]:
    """Generate distinct (cell_id, event_ts) keys with one hot cell, long gaps and many bucket boundaries."""
    rng = random.Random(seed)
    keys = {("lonely", at(0))}
    while len(keys) < count:
        hour_offset = rng.choice([-600_000, -30, -3, -2, -1, 0])
        seconds = rng.randrange(0, 3_600, 10) + rng.choice([0, 0, 0, 1e-6, -1e-6])
        keys.add(
            (rng.choice(["busy", "busy", "a", "b"]), at(seconds, hours=hour_offset))
        )
    return sorted(keys)


def random_incidents(seed: int, count: int = 60) -> list[dict]:
    """Generate incidents with overlapping, nested, tied, zero-length, inverted and open-ended intervals."""
    rng = random.Random(seed)
    labels = [make_incident("open", at(hours=-1), None, cell_id="b")]
    for i in range(count):
        start = at(minutes=rng.randrange(-200, 60, 5))
        end = start + timedelta(seconds=rng.choice([-60, 0, 10, 120, 300, 900, 4_000]))
        incident_type = rng.choice("WXYZ")
        cell_id = rng.choice(["busy", "a", "b", "silent"])
        labels.append(
            make_incident(
                f"I{i}", start, end, cell_id=cell_id, incident_type=incident_type
            )
        )
    return labels


def covers(incident: dict, row: dict) -> bool:
    has_ended = incident["end_ts"] is not None and incident["end_ts"] < row["event_ts"]
    return (
        incident["cell_id"] == row["cell_id"]
        and incident["start_ts"] <= row["event_ts"]
        and not has_ended
    )


def collect_by_key(df, column: str) -> dict:
    records = rows(df)
    values_by_key = {(row["cell_id"], row["event_ts"]): row[column] for row in records}
    assert len(values_by_key) == len(records)
    return values_by_key


def test_previous_row_is_found_across_buckets_and_gaps(spark):
    keys = random_keys(1)
    data = [
        make_measurement(ts, cell_id=c, latency_ms=float(i))
        for i, (c, ts) in enumerate(keys)
    ]
    sequenced = timeline.with_previous(
        make_df(spark, "cell_metrics", data), before="latency_ms"
    )
    expected = {
        k: i - 1 if i and keys[i - 1][0] == k[0] else None for i, k in enumerate(keys)
    }
    assert collect_by_key(sequenced, "before") == expected


@pytest.mark.parametrize(
    "delays", [[0], [0, 0, 0, 10, 700, 21_600], range(0, 200_000, 100)]
)
def test_predecessor_on_arrival(spark, delays, monkeypatch):
    monkeypatch.setattr("mastwatch.operators.matching.BLOCK_ROWS", 12)
    rng = random.Random(2)
    data = [
        make_measurement(
            ts, cell_id=c, processed_ts=ts + timedelta(seconds=rng.choice(delays))
        )
        for c, ts in random_keys(2)
    ]
    expected = {
        (row["cell_id"], row["event_ts"]): max(
            (
                other["event_ts"]
                for other in data
                if other["cell_id"] == row["cell_id"]
                and other["event_ts"] < row["event_ts"]
                and other["processed_ts"] <= row["processed_ts"]
            ),
            default=None,
        )
        for row in data
    }
    metrics = make_df(spark, "cell_metrics", data)
    sequenced = features.with_predecessors_on_arrival(metrics, metrics)
    assert collect_by_key(sequenced, "prev_event_ts") == expected


def test_oversized_five_minute_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_SLOT_ROWS", 20)
    timestamps = [
        *(at(n / 1_000) for n in range(100)),
        *map(at, range(1, 200)),
        at(hours=1),
    ]
    data = [
        make_measurement(ts, latency_ms=float(n)) for n, ts in enumerate(timestamps)
    ]
    skewed_metrics = make_df(spark, "cell_metrics", data)
    bucket_counts = (
        timeline.with_time_buckets(skewed_metrics, "unix_micros(event_ts)")
        .groupBy("_slot")
        .count()
    )
    assert max(row["count"] for row in rows(bucket_counts)) <= 20
    sequenced = timeline.with_previous(skewed_metrics, before="latency_ms")
    assert pairs(sequenced, "event_ts", "before") == dict(
        zip(timestamps, [None, *range(299)])
    )


def test_incident_flag_and_type(spark, either_join):
    labels = random_incidents(3)
    data = [score(ts, cell_id=c) for c, ts in random_keys(3)]
    expected = {}
    for row in data:
        active_incidents = sorted(
            (i for i in labels if covers(i, row)), key=lambda i: i["incident_id"]
        )
        latest = max(active_incidents, key=lambda i: i["start_ts"], default={})
        expected[row["cell_id"], row["event_ts"]] = latest.get("incident_type")
    inputs = make_df(spark, "anomaly_scores", data), make_df(spark, "incidents", labels)
    assert (
        collect_by_key(incidents.with_incident_type(*inputs), "incident_type")
        == expected
    )
    flags = collect_by_key(incidents.with_incident_flag(*inputs), "in_incident")
    assert flags == {
        key: incident_type is not None for key, incident_type in expected.items()
    }


def test_incident_flag_avoids_join_for_cell_with_many_incidents(spark):
    labels = [make_incident(f"I{i}", at(2 * i), at(2 * i)) for i in range(1_000)]
    scores = make_df(spark, "anomaly_scores", [score(at(10)), score(at(11))])
    flagged = incidents.with_incident_flag(scores, make_df(spark, "incidents", labels))
    assert "Join" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert pairs(flagged, "event_ts", "in_incident") == {at(10): True, at(11): False}


def test_detection_by_incident(spark, either_join):
    rng = random.Random(4)
    labels = random_incidents(4)
    data = [
        score(ts, cell_id=c, is_anomaly=rng.random() < 0.2) for c, ts in random_keys(4)
    ]
    expected = {}
    for incident in labels:
        incident_rows = [row for row in data if covers(incident, row)]
        anomaly_times = [row["event_ts"] for row in incident_rows if row["is_anomaly"]]
        expected[incident["incident_id"]] = (
            len(incident_rows),
            len(anomaly_times),
            min(anomaly_times, default=None),
        )
    report = evaluation.detection_by_incident(
        make_df(spark, "anomaly_scores", data), make_df(spark, "incidents", labels)
    )
    assert (
        pairs(report, "incident_id", "scored_rows", "flagged_rows", "first_flag_ts")
        == expected
    )


@pytest.mark.parametrize("fraction", [0.02, 0.95])
def test_bracketed_percentile_is_exact(spark, fraction):
    rng = np.random.default_rng(5)
    groups = {f"n={size}": rng.lognormal(size=size) for size in (*range(1, 62), 60_001)}
    groups["ties"], groups["stuck"] = rng.integers(0, 20, 5_000) * 1.0, np.full(
        900, 7.5
    )
    data = [
        {"cell_id": c, "event_ts": at(0), "x": x}
        for c, xs in groups.items()
        for x in xs
    ]
    df = make_df(
        spark, "cell_id string, event_ts timestamp, x double", data
    ).repartition(5)
    actual = pairs(
        bracketed_percentile(df, ["cell_id"], "x", fraction, "p"), "cell_id", "p"
    )
    expected = {name: np.quantile(xs, fraction) for name, xs in groups.items()}
    assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("listed_groups", [2, 1_000])
def test_skew_handling_preserves_hourly_rollup(
    spark, either_join, monkeypatch, listed_groups
):
    monkeypatch.setattr(joins, "MAX_LISTED_GROUPS", listed_groups)
    rng, keys = random.Random(6), random_keys(6)
    data = [
        make_measurement(ts, cell_id=c, latency_ms=rng.uniform(0, 99)) for c, ts in keys
    ]
    inputs = (
        make_df(spark, "cell_metrics", data),
        make_df(spark, "anomaly_scores", [score(ts, cell_id=c) for c, ts in keys[::7]]),
    )
    assert_rows_equal(
        rollups.hourly_cells(*inputs, max_gathered_rows=25),
        rollups.hourly_cells(*inputs),
    )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(0, 5_000, 1, 7).selectExpr("id", "least(id % 5, 2) AS tied")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered = number_rows(df, "nth", F.desc("tied"), "id")
    expected_order = sorted(range(5_000), key=lambda i: (-min(i % 5, 2), i))
    assert numbered.rdd.getNumPartitions() > 1
    assert pairs(numbered, "nth", "id") == dict(enumerate(expected_order, start=1))
    assert number_rows(df.filter("false"), "nth", "id").isEmpty()


@pytest.mark.parametrize("max_gathered_times", [200, 10_000])
def test_cooldowns_match_brute_force(spark, max_gathered_times):
    keys = random_keys(7)
    gaps = [timedelta(minutes=5), timedelta(hours=1)]
    expected = []
    for gap in gaps:
        last_alert_ts = {}
        for cell_id, ts in keys:
            if cell_id not in last_alert_ts or ts >= last_alert_ts[cell_id] + gap:
                last_alert_ts[cell_id] = ts
                expected.append(
                    {"cell_id": cell_id, "gap": gap.seconds * 10**6, "event_ts": ts}
                )
    anomalies = make_df(
        spark, "anomaly_scores", [score(ts, cell_id=c) for c, ts in keys]
    )
    candidates = anomalies.select("cell_id", "event_ts")
    assert_rows_equal(
        cooldowns.apply_cooldowns(candidates, gaps, max_gathered_times), expected
    )


def test_strict_cooldown_follows_arrival_order(spark, either_join):
    rng = random.Random(8)
    cooldown = timedelta(minutes=15)
    data = [
        score(
            ts,
            cell_id=c,
            model_version=version,
            detected_ts=ts.replace(second=0) + delay,
        )
        for c, ts in random_keys(8, count=300)
        for version in rng.sample(["v1", "v2"], rng.choice([1, 2]))
        for delay in [timedelta(minutes=rng.choice([1, 1, 1, 20, 90]))]
    ]
    state, expected = {"a": (at(hours=-2), 40)}, []
    for row in sorted(
        data, key=lambda r: (r["detected_ts"], r["event_ts"], r["model_version"])
    ):
        last_alert_ts, count = state.get(row["cell_id"], (None, 0))
        if last_alert_ts is None or row["event_ts"] >= last_alert_ts + cooldown:
            state[row["cell_id"]] = row["event_ts"], count + 1
            expected.append({**row, "alert_no": count + 1})
    initial_state = [
        {"cell_id": "a", "last_alert_ts": at(hours=-2), "alerts_so_far": 40}
    ]
    anomalies = make_df(spark, "anomaly_scores", data).drop("forced")
    actual = cooldowns.apply_strict_cooldown(
        anomalies, make_df(spark, "cell_cooldowns", initial_state), cooldown
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    "policy",
    [
        AlertPolicy(),
        AlertPolicy(lookback=timedelta(minutes=4), cooldown=timedelta(seconds=610)),
        AlertPolicy(cooldown=timedelta(0)),
    ],
)
def test_poll_assignment_matches_sequential_polling(spark, policy):
    rng = random.Random(9)
    data = [
        score(
            ts,
            cell_id=c,
            detected_ts=ts + timedelta(seconds=rng.choice([-30, 0, 15, 2_650])),
        )
        for c, ts in random_keys(9, count=250)
        if ts > at(hours=-4)
    ]
    last_alert_ts = {"b": at(minutes=-181)}
    expected = {}
    for poll_ts in (at(seconds, minutes=-181) for seconds in range(20, 6 * 3_600, 20)):
        pending_by_cell = defaultdict(list)
        for row in data:
            key = row["cell_id"], row["event_ts"]
            if (
                row["detected_ts"] <= poll_ts < key[1] + policy.lookback
                and key not in expected
            ):
                pending_by_cell[key[0]].append(key)
        for cell_id, keys in pending_by_cell.items():
            if (
                cell_id not in last_alert_ts
                or last_alert_ts[cell_id] <= poll_ts - policy.cooldown
            ):
                last_alert_ts[cell_id] = poll_ts
                expected.update(dict.fromkeys(keys, poll_ts))
    initial_state = make_df(
        spark, "cell_cooldowns", [{"cell_id": "b", "last_alert_ts": at(minutes=-181)}]
    )
    assigned = cooldowns.assign_polls(
        make_df(spark, "anomaly_scores", data), initial_state, policy
    )
    assert collect_by_key(assigned, "created_ts") == expected


def test_large_dimension_join_distributes_hot_key_across_partitions(spark):
    facts = spark.range(9_000).selectExpr(
        "'busy' AS cell_id", "timestamp_seconds(id) AS event_ts"
    )
    dimension = make_df(
        spark, "cell_id string, band string", [{"cell_id": "busy", "band": "n78"}]
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined = joins.join_dimension(facts, dimension, ["cell_id"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 3_000
