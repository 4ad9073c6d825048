"""Build, open, deliver and link help desk tickets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions import times
from mastwatch.jobs import alerting
from mastwatch.operators import tickets
from mastwatch.operators.funnel import build_funnel
from mastwatch.plans.defaults import AS_OF
from mastwatch.schemas import TICKET_LINK
from mastwatch.sources.endpoints import Service
from mastwatch.sources.services import resolve_helpdesk
from mastwatch.sources.warehouse import Source, Warehouse, open_warehouse


def build_ticket_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Build the ticket title, description and priority for each severe alert without a ticket."""
    unticketed = tickets.find_unticketed_alerts(
        *open_warehouse(spark, source).read_all("alerts", "tickets")
    )
    return tickets.build_payloads(unticketed)


def open_missing_tickets(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Open and return a local ticket for every severe alert without one, oldest alert first."""
    return _open_missing_tickets(
        open_warehouse(spark, source, out_dir), as_of, desk=None
    )


def deliver_tickets_to_helpdesk(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    desk: Service | None = None,
) -> DataFrame:
    """Send every severe alert without a ticket to the help desk; link and return the tickets.

    The help desk is resolved from ``desk``, then ``spark.mastwatch.helpdesk.url``, then the
    recorded ``helpdesk_replies``. Falls back to a local ticket if there is no help desk or a
    request fails; ``sink`` distinguishes local tickets from help desk tickets.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    new_tickets = _open_missing_tickets(
        warehouse, as_of, desk or resolve_helpdesk(warehouse)
    )
    link_tickets(spark, warehouse)
    return new_tickets


def link_tickets(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Link each alert to its latest ticket and return the links that were updated."""
    warehouse = open_warehouse(spark, source, out_dir)
    relinked = tickets.relink_alerts(*warehouse.read_all("alerts", "tickets"))
    warehouse["alerts"].upsert(relinked)
    return relinked.select("alert_id", *TICKET_LINK, "previous_sys_id")


def alert_ticket_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the funnel of measurements, anomalies, alerts and tickets per site and day."""
    warehouse = open_warehouse(spark, source)
    return build_funnel(
        *warehouse.read_all("cell_metrics", "anomaly_scores", "alerts", "tickets")
    )


def _open_missing_tickets(
    warehouse: Warehouse, as_of: datetime, desk: Service | None
) -> DataFrame:
    unticketed = tickets.find_unticketed_alerts(
        *warehouse.read_all("alerts", "tickets")
    )
    new_tickets = alerting.open_tickets(
        warehouse,
        unticketed,
        times.timestamp_literal(as_of),
        ["created_ts", "alert_id"],
        desk,
    )
    return new_tickets.select(
        "alert_id", "sys_id", "ticket_number", "short_description", "sink", "created_ts"
    )
