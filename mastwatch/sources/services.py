"""Resolve the external services used by a warehouse's jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from mastwatch.operators.frames import extend
from mastwatch.operators.summaries import MEASUREMENT_REQUEST_ID
from mastwatch.settings import HELPDESK_TIMEOUT, LLM_TIMEOUT
from mastwatch.sources.endpoints import HttpService, RecordedService, Service
from mastwatch.sources.warehouse import Warehouse

# Sentinel model name that disables the LLM.
LLM_DISABLED = "off"


@dataclass(frozen=True)
class LlmEndpoint:
    """A chat completions service and the name of the model to call."""

    service: Service
    model: str


def resolve_helpdesk(warehouse: Warehouse) -> Service | None:
    """Return the service at ``spark.mastwatch.helpdesk.url``, falling back to recorded responses."""
    return _resolve_service(
        warehouse, "helpdesk", "helpdesk_replies", "alert_id", HELPDESK_TIMEOUT
    )


def resolve_llm(
    warehouse: Warehouse,
    service: Service | None = None,
    model: str | None = None,
    timeout: timedelta = LLM_TIMEOUT,
) -> LlmEndpoint | None:
    """Resolve the LLM from the arguments, then ``spark.mastwatch.writer``, then recorded responses."""
    model = model or warehouse.spark.conf.get("spark.mastwatch.writer.model", None)
    request_id_expr = f"coalesce(alert_id, {MEASUREMENT_REQUEST_ID})"
    service = service or _resolve_service(
        warehouse, "writer", "model_replies", request_id_expr, timeout
    )
    if service is None or model == LLM_DISABLED:
        return None
    if not model and not isinstance(service, RecordedService):
        raise ValueError("name the language model that should word the alerts")
    return LlmEndpoint(service, model or "recorded")


def _resolve_service(
    warehouse: Warehouse,
    name: str,
    recordings_table: str,
    request_id_expr: str,
    timeout: timedelta,
) -> Service | None:
    live_service = HttpService.from_conf(warehouse.spark, name, timeout)
    if live_service or warehouse[recordings_table].is_new():
        return live_service
    return RecordedService(
        extend(warehouse.read(recordings_table), request_id=request_id_expr), timeout
    )
