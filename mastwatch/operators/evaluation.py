"""Evaluate detector scores against incident labels and compare model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.functions.numbers import round_half_up, safe_divide
from mastwatch.functions.text import case_when
from mastwatch.operators.detection import filter_by_version
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.incidents import (
    END_MICROS,
    incident_flags_by_kind,
    exclude_incident_rows,
    with_incident_flag,
)
from mastwatch.operators.joins import join_facts, join_dimension, union_by_name
from mastwatch.operators.sketches import approx_quantile
from mastwatch.operators.timeline import with_running_aggregates
from mastwatch.schemas import MEASUREMENT_KEY

THRESHOLD_STEPS = range(-10, 11)

_OUTCOMES = {
    "true_positives": "is_anomaly AND in_incident",
    "false_positives": "is_anomaly AND NOT in_incident",
    "true_negatives": "NOT is_anomaly AND NOT in_incident",
    "false_negatives": "NOT is_anomaly AND in_incident",
}
_RATES = {
    "precision": safe_divide("true_positives", "true_positives + false_positives"),
    "recall": safe_divide("true_positives", "true_positives + false_negatives"),
    "f1": safe_divide(
        "2 * true_positives", "2 * true_positives + false_positives + false_negatives"
    ),
    "false_positive_rate": safe_divide(
        "false_positives", "false_positives + true_negatives"
    ),
}


def label_scores(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Label each prediction with ``is_incident``: 1 if it falls within an incident, otherwise 0."""
    predictions = scores.select(*MEASUREMENT_KEY, "model_version", "is_anomaly")
    labelled = with_incident_flag(predictions, incidents)
    return labelled.selectExpr(*predictions.columns, "int(in_incident) AS is_incident")


def compute_confusion_matrix(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the confusion matrix per model version, with rates rounded to four decimals."""
    counts = aggregate_by(
        incident_flags_by_kind(scores, incidents, ["model_version", "is_anomaly"]),
        ["model_version"],
        samples="count(*)",
        **{
            outcome: f"count_if({condition})"
            for outcome, condition in _OUTCOMES.items()
        },
    )
    return extend(
        counts, **{name: round_half_up(rate, 4) for name, rate in _RATES.items()}
    )


def threshold_sweep(
    scores: DataFrame, incidents: DataFrame, steps: range = THRESHOLD_STEPS
) -> DataFrame:
    """Compute the confusion matrix for each ascending step, flagging scores below ``step / 100``.

    Scores are pre-aggregated by the first step that flags them, so only the counts are exploded
    across all steps.
    """
    first_step = case_when(
        (f"anomaly_score < {step / 100}D", str(step)) for step in steps
    )
    counts = aggregate_by(
        with_incident_flag(scores, incidents),
        ["model_version", "in_incident", f"{first_step} AS first_step"],
        size="count(*)",
    )
    counts_by_step = extend(
        counts, step=f"explode(array({', '.join(map(str, steps))}))"
    )
    outcomes = aggregate_by(
        extend(counts_by_step, is_anomaly="coalesce(first_step <= step, false)"),
        ["model_version", "step", "step / 100D AS threshold"],
        **{
            outcome: f"sum(IF({condition}, size, 0))"
            for outcome, condition in _OUTCOMES.items()
        },
    )
    return extend(outcomes, **_RATES).drop("f1")


def false_positives_by_hour(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the false positive count and rate per model version and UTC hour of day."""
    return aggregate_by(
        exclude_incident_rows(scores, incidents),
        ["model_version", f"{times.utc_hour_of_day('event_ts')} AS hour_of_day"],
        normal_scores="count(*)",
        false_positives="count_if(is_anomaly)",
        false_positive_rate="count_if(is_anomaly) / count(*)",
    )


def normal_score_cutoff(
    scores: DataFrame,
    incidents: DataFrame,
    quantile: float = 0.02,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the given ``quantile`` of the scores outside incidents, per model version."""
    return aggregate_by(
        exclude_incident_rows(scores, incidents),
        ["model_version"],
        normal_scores="count(*)",
        cutoff=approx_quantile("anomaly_score", quantile, rank_error),
    )


def compare_versions(
    scores: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Compare two model versions' flags and scores per cell, on the measurements both scored."""
    old_scores, new_scores = (
        filter_by_version(scores, version).selectExpr(
            *MEASUREMENT_KEY,
            f"is_anomaly AS {prefix}_flag",
            f"anomaly_score AS {prefix}_score",
        )
        for prefix, version in (("old", old_version), ("new", new_version))
    )
    return aggregate_by(
        join_facts(old_scores, new_scores, MEASUREMENT_KEY),
        ["cell_id"],
        pairs="count(*)",
        both_flag="count_if(old_flag AND new_flag)",
        old_only="count_if(old_flag AND NOT new_flag)",
        new_only="count_if(new_flag AND NOT old_flag)",
        neither_flags="count_if(NOT old_flag AND NOT new_flag)",
        avg_score_shift="avg(new_score - old_score)",
    )


def detection_by_incident(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the scored row count, flagged row count and detection delay for each incident.

    Avoids a range join, which would fan out on overlapping incidents. Instead, reverse running
    totals are read at each incident's start and just after its end, then subtracted.
    """
    intervals = extend(
        incidents.select(
            "incident_id", "cell_id", "incident_type", "start_ts", "end_ts"
        ),
        first="unix_micros(start_ts)",
        beyond=f"greatest({END_MICROS} + 1, unix_micros(start_ts))",
    )
    cell_bounds = aggregate_by(
        intervals, ["cell_id"], first="min(first)", beyond="max(beyond)"
    )
    score_events = (
        extend(
            join_dimension(scores, cell_bounds, ["cell_id"]), at="unix_micros(event_ts)"
        )
        .filter("at >= first AND at < beyond")
        .selectExpr(
            "cell_id",
            "at",
            "1L AS scored",
            "bigint(is_anomaly) AS flagged",
            "IF(is_anomaly, event_ts, NULL) AS next_flag_ts",
        )
    )
    incident_cols = ["incident_id", "cell_id", "incident_type", "start_ts"]
    boundaries = intervals.selectExpr(
        *incident_cols, "stack(2, first, 1, beyond, -1) AS (at, sign)"
    )
    running_totals = with_running_aggregates(
        union_by_name(score_events, boundaries),
        "-at",
        {"scored": "sum", "flagged": "sum", "next_flag_ts": "min"},
    )
    incident_stats = aggregate_by(
        running_totals.filter("sign IS NOT NULL"),
        incident_cols,
        scored_rows="coalesce(sum(sign * scored), 0)",
        flagged_rows="coalesce(sum(sign * flagged), 0)",
        detected="coalesce(sum(sign * flagged), 0) > 0",
        first_flag_ts="IF(sum(sign * flagged) > 0, min(next_flag_ts), NULL)",
    )
    delay_expr = times.seconds_between("start_ts", "first_flag_ts")
    return extend(incident_stats, delay_seconds=delay_expr).drop("start_ts")
