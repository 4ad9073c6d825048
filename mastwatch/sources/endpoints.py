"""Clients for external JSON request/response services, called from the executors."""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions import documents
from mastwatch.operators.frames import extend
from mastwatch.operators.ranking import earliest_per_key
from mastwatch.session import checkpoint_reliably
from mastwatch.settings import HELPDESK_TIMEOUT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RecordedService:
    """A service stub backed by a table of recorded responses, keyed by ``request_id``.

    The earliest recording for each request is used. It is successful if it has a 2xx status,
    arrived within ``time_limit`` and has a valid UTF-8 body.
    """

    recordings: DataFrame
    time_limit: timedelta

    def answer(self, requests: DataFrame) -> DataFrame:
        timeout_ms = self.time_limit / timedelta(milliseconds=1)
        error_expr = f"""
            CASE
                WHEN http_status IS NULL THEN 'no connection'
                WHEN elapsed_ms > {timeout_ms} THEN 'timed out'
                WHEN http_status NOT BETWEEN 200 AND 299 THEN 'status ' || http_status
                WHEN {documents.decode_utf8("body")} IS NULL THEN 'unreadable body'
            END"""
        earliest_df = earliest_per_key(self.recordings, ["request_id"], ["reply_id"])
        calls_df = extend(
            requests.join(earliest_df, "request_id", "left"), error=error_expr
        )
        return calls_df.selectExpr(
            "request_id", "nvl2(error, NULL, string(body)) AS reply", "error"
        )


# A live service takes a request ID and body, and returns the response body or raises.
LiveService = Callable[[str, str], str]
Service = LiveService | RecordedService


class HttpService:
    """A client that calls a service by HTTP POST.

    Task retries resend requests, so the request ID is sent as an idempotency key.
    """

    def __init__(
        self,
        url: str,
        authorization: str | None = None,
        timeout: timedelta = HELPDESK_TIMEOUT,
    ):
        self.url = url
        self._authorization = authorization
        self._timeout_seconds = timeout.total_seconds()

    @classmethod
    def from_conf(
        cls, spark: SparkSession, name: str, timeout: timedelta
    ) -> HttpService | None:
        """Create a client for ``spark.mastwatch.<name>.url``, or return ``None`` if it is unset.

        ``spark.mastwatch.<name>.token`` is the value of the Authorization header.
        """
        url = spark.conf.get(f"spark.mastwatch.{name}.url", None)
        token = spark.conf.get(f"spark.mastwatch.{name}.token", None)
        return cls(url, token, timeout) if url else None

    def __call__(self, request_id: str, body: str) -> str:
        request = urllib.request.Request(self.url, body.encode())
        request.add_header("Content-Type", "application/json")
        request.add_header("Idempotency-Key", request_id)
        if self._authorization:
            request.add_unredirected_header("Authorization", self._authorization)
        with urllib.request.urlopen(request, timeout=self._timeout_seconds) as response:
            return response.read().decode()


def call_service(
    requests: DataFrame, service: Service, max_connections: int = 16
) -> DataFrame:
    """Send each ``request`` and return its ``reply`` or ``error``, keyed by ``request_id``.

    Every request is attempted regardless of earlier failures. The result is checkpointed, so
    reusing it does not resend the requests.
    """
    if isinstance(service, RecordedService):
        return checkpoint_reliably(service.answer(requests))

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _send_all(batches, service)

    outgoing_df = requests.select("request_id", "request").repartition(
        max_connections, "request_id"
    )
    return checkpoint_reliably(
        outgoing_df.mapInArrow(
            send_partition, "request_id string, reply string, error string"
        )
    )


def _send_all(
    batches: Iterator[pa.RecordBatch], service: LiveService
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.string()) for name in ("request_id", "reply", "error")]
    )

    def send_request(request_id: str, request: str) -> dict:
        try:
            return {"request_id": request_id, "reply": service(request_id, request)}
        except Exception as error:
            return {"request_id": request_id, "error": repr(error)}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [send_request(**row) for row in batch.to_pylist()], schema
        )
