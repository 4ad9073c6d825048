"""Throttle alerts by enforcing a per-cell cooldown after each one.

Whether a timestamp alerts depends on the last one that did, which no window function can express.
These operators therefore fold over each cell's sorted timestamps, after bounding their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import find_skewed_keys, join_dimension, union_by_name
from mastwatch.operators.ranking import earliest_per_key
from mastwatch.operators.timeline import with_running_aggregates
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.session import checkpoint_reliably
from mastwatch.settings import AlertPolicy

BACKTEST_MINUTES = (5, 15, 30, 60)

# Above this count, a cell's timestamps are never collected into a single array.
MAX_COLLECTED_TIMES = 250_000


def apply_cooldowns(
    candidates: DataFrame,
    cooldowns: Sequence[timedelta],
    max_collected_times: int = MAX_COLLECTED_TIMES,
) -> DataFrame:
    """Per cell and cooldown, keep the first event and each next one at least a cooldown later.

    ``candidates`` must hold distinct ``(cell_id, event_ts)`` pairs and is read more than once.
    The result adds ``gap``, the cooldown in microseconds.
    """
    gaps = sorted({times.duration_to_micros(cooldown) for cooldown in cooldowns})
    if gaps[0] <= 0:
        raise ValueError("a cooldown must be longer than zero")
    skewed_cells = find_skewed_keys(candidates, ["cell_id"], max_collected_times)
    if skewed_cells is None:
        alert_times = _throttle_by_fold(candidates, gaps)
    else:
        alert_times = union_by_name(
            _throttle_by_fold(
                join_dimension(candidates, skewed_cells, ["cell_id"], "left_anti"), gaps
            ),
            _throttle_by_pointer_doubling(
                join_dimension(candidates, skewed_cells, ["cell_id"], "left_semi"), gaps
            ),
        )
    return alert_times.selectExpr("cell_id", "gap", "timestamp_micros(at) AS event_ts")


def _explode_gaps(gaps: list[int]) -> str:
    return f"explode(array({', '.join(f'{gap}L' for gap in gaps)}))"


def _throttle_by_fold(candidates: DataFrame, gaps: list[int]) -> DataFrame:
    times_by_cell = aggregate_by(
        candidates,
        ["cell_id"],
        instants="sort_array(collect_list(unix_micros(event_ts)))",
    )
    alert_times_expr = """aggregate(
        instants,
        slice(instants, 1, 1),
        (kept, at) -> IF(at >= element_at(kept, -1) + gap, concat(kept, array(at)), kept)
    )"""
    return extend(times_by_cell, gap=_explode_gaps(gaps)).selectExpr(
        "cell_id", "gap", f"explode({alert_times_expr}) AS at"
    )


def _throttle_by_pointer_doubling(candidates: DataFrame, gaps: list[int]) -> DataFrame:
    """Link each timestamp to the next one eligible to alert, then traverse by pointer doubling.

    Each iteration self-joins the links, so a chain of n alerts takes log2(n) iterations, each
    distributed across the cluster by timestamp.
    """
    event_times = candidates.selectExpr("cell_id", "unix_micros(event_ts) AS at")
    probes = extend(extend(event_times, gap=_explode_gaps(gaps)), position="at + gap")
    targets = event_times.selectExpr("cell_id", "at AS position", "at AS next")
    node_key = ["cell_id", "gap", "at"]
    links = checkpoint_reliably(
        with_running_aggregates(
            union_by_name(probes, targets), "-position", {"next": "min"}
        )
        .filter("gap IS NOT NULL AND next IS NOT NULL")
        .select(*node_key, "next")
    )
    alert_times = extend(
        aggregate_by(event_times, ["cell_id"], at="min(at)"), gap=_explode_gaps(gaps)
    )
    while not links.isEmpty():
        successors = alert_times.join(links, node_key).selectExpr(
            "cell_id", "gap", "next AS at"
        )
        alert_times = checkpoint_reliably(
            union_by_name(alert_times, successors).hint("rebalance")
        )
        next_links = links.selectExpr("cell_id", "gap", "at AS next", "next AS after")
        two_hop_links = links.join(next_links, ["cell_id", "gap", "next"])
        links = checkpoint_reliably(
            two_hop_links.selectExpr(*node_key, "after AS next")
        )
    return alert_times


def backtest(
    scores: DataFrame, cooldown_minutes: Sequence[int] = BACKTEST_MINUTES
) -> DataFrame:
    """Count the anomalies that would have alerted or been suppressed, per cell and cooldown."""
    anomalies = checkpoint_reliably(
        scores.filter("is_anomaly").select(*MEASUREMENT_KEY).distinct()
    )
    alert_counts = aggregate_by(
        apply_cooldowns(
            anomalies, [timedelta(minutes=minutes) for minutes in cooldown_minutes]
        ),
        [
            "cell_id",
            f"int(gap DIV {times.duration_to_micros(times.MINUTE)}) AS cooldown_minutes",
        ],
        alert_count="count(*)",
        last_alert_ts="max(event_ts)",
    )
    return alert_counts.join(
        aggregate_by(anomalies, ["cell_id"], flags="count(*)"), "cell_id"
    ).selectExpr(
        "cell_id",
        "cooldown_minutes",
        "alert_count",
        "flags - alert_count AS suppressed",
        "last_alert_ts",
    )


def apply_strict_cooldown(
    anomalies: DataFrame, cooldown_state: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Select anomalies to alert in ``detected_ts`` order, at most one per event-time cooldown.

    ``cooldown_state`` holds each cell's ``last_alert_ts`` and ``alerts_so_far``, from which the
    output ``alert_no`` continues. An anomaly that arrives after one with a later event time never
    alerts. Once those are dropped, arrival order matches event order and :func:`apply_cooldowns`
    applies.
    """
    eligible = join_dimension(anomalies, cooldown_state, ["cell_id"], "left").filter(
        f"last_alert_ts IS NULL OR event_ts >= {times.shift_timestamp('last_alert_ts', cooldown)}"
    )
    first_detections = earliest_per_key(
        eligible, MEASUREMENT_KEY, ["detected_ts", "model_version"]
    )
    with_running_min = with_running_aggregates(
        extend(checkpoint_reliably(first_detections), soonest="detected_ts"),
        "-unix_micros(event_ts)",
        {"soonest": "min"},
    )
    in_order = checkpoint_reliably(with_running_min.filter("detected_ts = soonest"))
    numbered_alerts = extend(
        apply_cooldowns(in_order.select(*MEASUREMENT_KEY), [cooldown]),
        nth="row_number() OVER (PARTITION BY cell_id ORDER BY event_ts)",
    )
    return in_order.join(numbered_alerts, MEASUREMENT_KEY).selectExpr(
        *anomalies.columns, "coalesce(alerts_so_far, 0) + nth AS alert_no"
    )


def assign_polls(
    anomalies: DataFrame, last_alerts: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Set ``created_ts`` to the time of the poll that alerts each anomaly, dropping expired ones.

    An anomaly is ready at the first poll at or after its ``detected_ts`` and expires one lookback
    period after its ``event_ts``. A poll alerts all ready anomalies in a cell unless the cell is in
    cooldown, either from an earlier poll here or from its ``last_alert_ts`` in ``last_alerts``. The
    fold processes one entry per cell and poll, regardless of the number of anomalies.
    ``anomalies`` is read twice.
    """
    period = times.duration_to_micros(policy.poll_period)
    cooldown = times.duration_to_micros(policy.cooldown)
    pending = extend(
        anomalies,
        ready=f"unix_micros({times.ceil_to('detected_ts', policy.poll_period)})",
        expiry=f"unix_micros(event_ts) + {times.duration_to_micros(policy.lookback)}L",
    )
    batches = aggregate_by(pending, ["cell_id", "ready"], expiry="max(expiry)")
    batches_by_cell = aggregate_by(
        batches, ["cell_id"], waves="sort_array(collect_list(struct(ready, expiry)))"
    )
    last_poll = "coalesce(try_element_at(polls, -1).at, unix_micros(last_alert_ts))"
    poll_after_cooldown = (
        f"{last_poll} + {cooldown}L + pmod(-{last_poll} - {cooldown}L, {period}L)"
    )
    next_poll = f"greatest(wave.ready, {poll_after_cooldown})"
    polls_expr = f"""aggregate(
        waves,
        CAST(array() AS array<struct<since: bigint, at: bigint>>),
        (polls, wave) -> IF(
            coalesce(wave.ready > try_element_at(polls, -1).at, true) AND {next_poll} < wave.expiry,
            concat(polls, array(named_struct('since', wave.ready, 'at', {next_poll}))),
            polls
        )
    )"""
    poll_schedule = (
        batches_by_cell.join(last_alerts, "cell_id", "left")
        .selectExpr("cell_id", f"inline({polls_expr})")
        .selectExpr(
            "cell_id", "at", f"explode(sequence(since, at, {period}L)) AS ready"
        )
    )
    assigned = pending.join(poll_schedule, ["cell_id", "ready"]).filter("at < expiry")
    return assigned.selectExpr(*anomalies.columns, "timestamp_micros(at) AS created_ts")
