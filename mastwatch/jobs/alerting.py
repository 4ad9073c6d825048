"""Jobs that raise alerts, open tickets and link the two.

Alerts are written first, then tickets, then links. Each step picks up pending work from the
previous one, so the next run completes a run that was interrupted between steps.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import rules, times
from mastwatch.operators import alerts, summaries, tickets
from mastwatch.operators.frames import extend
from mastwatch.operators.joins import union_by_name
from mastwatch.session import checkpoint_reliably
from mastwatch.settings import AlertPolicy
from mastwatch.sources.endpoints import Service, call_service
from mastwatch.sources.services import LlmEndpoint
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.tables import empty_frame
from mastwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_due_anomalies(
    warehouse: Warehouse, as_of: datetime, policy: AlertPolicy
) -> DataFrame:
    """Return the anomalies that a poll at ``as_of`` would alert on."""
    lookback_range = TimeRange.since(as_of - policy.lookback)
    return alerts.get_alert_candidates(
        warehouse.read("anomaly_scores", lookback_range),
        warehouse.read("cell_metrics", lookback_range),
        warehouse.read("cells"),
        warehouse["alerts"].revisions(),
        as_of,
        policy,
    )


def poll(
    warehouse: Warehouse,
    as_of: datetime,
    policy: AlertPolicy,
    baselines_df: DataFrame | None = None,
    helpdesk: Service | None = None,
) -> DataFrame:
    """Raise all alerts due at ``as_of`` and return the stored alerts for that poll."""
    table = warehouse["alerts"]
    poll_ts = times.timestamp_literal(as_of)
    candidates_df = extend(
        get_due_anomalies(warehouse, as_of, policy), created_ts=poll_ts
    )
    table.append(alerts.build_alerts(candidates_df, baselines_df))
    lookback_range = TimeRange.since(as_of - policy.lookback)
    has_generated_id = f"alert_id = {alerts.ALERT_ID}"
    needs_escalation = (
        f"{has_generated_id} AND {rules.NEEDS_TICKET} AND ticket_sys_id IS NULL"
    )
    escalate_alerts(
        warehouse,
        checkpoint_reliably(table.read(lookback_range).filter(needs_escalation)),
        helpdesk,
    )
    return table.read(lookback_range).filter(
        f"{has_generated_id} AND created_ts = {poll_ts}"
    )


def escalate_alerts(
    warehouse: Warehouse,
    alerts_df: DataFrame,
    helpdesk: Service | None = None,
    are_new: bool = False,
) -> None:
    """Open and link a ticket for each HIGH or CRITICAL stored alert in ``alerts_df``.

    Tickets are numbered by poll time, then by descending event time. Set ``are_new`` to skip the
    lookup of existing tickets, since new alerts cannot have one yet.
    """
    table = warehouse["tickets"]
    existing_tickets_df = (
        empty_frame(table.spark, table.spec.columns) if are_new else table.read()
    )
    order_by = ["created_ts", F.desc("event_ts"), "cell_id"]
    unticketed_df = tickets.find_unticketed_alerts(alerts_df, existing_tickets_df)
    new_tickets_df = open_tickets(
        warehouse, unticketed_df, "created_ts", order_by, helpdesk
    )
    warehouse["alerts"].upsert(
        tickets.relink_alerts(
            alerts_df, existing_tickets_df.unionByName(new_tickets_df)
        )
    )


def open_tickets(
    warehouse: Warehouse,
    unticketed_df: DataFrame,
    opened_ts: str,
    order_by: list[Column | str],
    helpdesk: Service | None = None,
) -> DataFrame:
    """Store and return a ticket for each alert in ``unticketed_df``.

    Calls ``helpdesk`` first, if provided. Alerts it does not confirm fall back to a local ticket.
    """
    table, ticket_dfs = warehouse["tickets"], []
    if helpdesk:
        responses_df = _call_service(
            helpdesk, tickets.build_helpdesk_requests(unticketed_df), "the help desk"
        )
        ticket_dfs.append(
            table.insert_absent(
                tickets.parse_helpdesk_tickets(unticketed_df, responses_df, opened_ts)
            )
        )
        unticketed_df = tickets.find_unticketed_alerts(unticketed_df, ticket_dfs[0])
    ticket_dfs.append(
        table.append(
            tickets.build_local_tickets(
                unticketed_df, table.row_count(), opened_ts, order_by
            )
        )
    )
    return union_by_name(*ticket_dfs)


def summarize_alerts(warehouse: Warehouse, llm: LlmEndpoint | None) -> None:
    """Upsert a summary for every alert, using the LLM if provided and rules otherwise.

    Alerts that already have an LLM summary are skipped.
    """
    table = warehouse["alert_summaries"]
    llm_summaries_df = table.read().filter("source != 'rules'")
    pending_df = warehouse.read("alerts").join(
        llm_summaries_df, "alert_id", "left_anti"
    )
    summaries_df = summaries.build_rule_summaries(pending_df)
    if llm:
        llm_summaries_df = _generate_summaries(
            llm, summaries.build_alert_requests(pending_df, llm.model)
        )
        summaries_df = summaries.with_llm_summary(summaries_df, llm_summaries_df)
    table.upsert(summaries_df)


def attach_summaries(warehouse: Warehouse, llm: LlmEndpoint) -> None:
    """Backfill ``evidence.llm_summary`` for alerts that have evidence but no LLM summary."""
    table = warehouse["alerts"]
    pending_df = table.read().filter(
        "evidence IS NOT NULL AND evidence.llm_summary IS NULL"
    )
    llm_summaries_df = _generate_summaries(
        llm, summaries.build_alert_requests(pending_df, llm.model)
    )
    enriched_df = summaries.attach_llm_summary(
        pending_df, "evidence", "alert_id", llm_summaries_df
    )
    table.upsert(enriched_df.filter("evidence.llm_summary IS NOT NULL"))


def add_llm_summary(analysis_df: DataFrame, llm: LlmEndpoint | None) -> DataFrame:
    """Add ``llm_summary`` to each cell's explanation; null if ``llm`` is None or the call fails."""
    if llm is None:
        explanation_col = F.col("explanation").withField(
            "llm_summary", F.expr("string(NULL)")
        )
        return analysis_df.withColumn("explanation", explanation_col)
    checkpointed_df = checkpoint_reliably(
        extend(analysis_df, event_ts="current_metrics.event_ts")
    )
    context_expr = "struct(explanation.possible_cause AS cause, explanation.evidence, current_metrics)"
    request_id = summaries.MEASUREMENT_REQUEST_ID
    llm_summaries_df = _generate_summaries(
        llm,
        summaries.build_chat_requests(
            checkpointed_df, request_id, context_expr, llm.model
        ),
    )
    return summaries.attach_llm_summary(
        checkpointed_df, "explanation", request_id, llm_summaries_df
    ).drop("event_ts")


def _generate_summaries(llm: LlmEndpoint, requests_df: DataFrame) -> DataFrame:
    return summaries.parse_llm_replies(
        _call_service(llm.service, requests_df, "the language model")
    )


def _call_service(
    service: Service, requests_df: DataFrame, service_name: str
) -> DataFrame:
    responses_df = call_service(requests_df, service)
    error_count, sample_error = responses_df.selectExpr(
        "count(error)", "min(error)"
    ).first()
    if error_count:
        logger.warning(
            "%d calls to %s failed, for example with %s",
            error_count,
            service_name,
            sample_error,
        )
    return responses_df
