"""Diagnose the likely cause of an anomaly and attach supporting evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.functions import rules
from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by
from mastwatch.operators.incidents import with_incident_type
from mastwatch.operators.joins import join_dimension
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.session import checkpoint_reliably


def diagnose(df: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Add ``baseline_throughput`` and ``possible_cause`` to measurements with cell capacity.

    Congestion is a drop below the cell's baseline throughput, so detecting it requires ``baselines``.
    """
    if baselines is None:
        with_baseline = extend(df, baseline_throughput=rules.baseline_throughput())
    else:
        mean_throughput = baselines.selectExpr(
            "cell_id", "mean_throughput_mbps AS _usual"
        )
        with_baseline = extend(
            join_dimension(df, mean_throughput, ["cell_id"], "left"),
            baseline_throughput=rules.baseline_throughput("_usual"),
        ).drop("_usual")
    return extend(with_baseline, possible_cause=rules.possible_cause())


def explain(df: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Run :func:`diagnose`, then add ``evidence``, ``recommended_action`` and ``source``."""
    with_evidence_lines = with_columns_no_pushdown(
        diagnose(df, baselines), **rules.EVIDENCE_LINES
    )
    explained = with_columns_no_pushdown(
        with_evidence_lines,
        evidence=rules.evidence(),
        recommended_action=rules.recommended_action(),
        source="'rules'",
    )
    return explained.drop(*rules.EVIDENCE_LINES)


def compare_causes_to_incident_types(
    diagnosed: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute the distribution of diagnosed causes per labelled incident type, including 'NONE'."""
    causes = checkpoint_reliably(diagnosed.select(*MEASUREMENT_KEY, "possible_cause"))
    counts = aggregate_by(
        with_incident_type(causes, incidents),
        ["coalesce(incident_type, 'NONE') AS incident_type", "possible_cause"],
        measurements="count(*)",
    )
    share_expr = "measurements / sum(measurements) OVER (PARTITION BY incident_type)"
    return extend(counts, share=share_expr)
