"""Business rules for measurements: outage detection, severity, likely root cause and evidence."""

from __future__ import annotations

from dataclasses import dataclass

from mastwatch.functions.text import case_when, format_fixed_point, is_in, quoted

# Defaults for missing values. A signal of 0 dBm means the sensor reported no reading.
_STATUS = "IF(network_status != '', network_status, 'UP')"
_USERS = "coalesce(active_users, 0)"
_THROUGHPUT = "coalesce(throughput_mbps, 0D)"
_LATENCY = "coalesce(latency_ms, 0D)"
_LOSS = "coalesce(packet_loss_pct, 0D)"
_SIGNAL = "IF(signal_strength_dbm != 0, signal_strength_dbm, -80D)"
_CPU = "coalesce(cpu_usage_pct, 0D)"
_MEMORY = "coalesce(memory_usage_pct, 0D)"

UTILIZATION = f"({_USERS} / greatest(max_capacity_users, 1))"

# An outage overrides the detector and caps the score at OUTAGE_OVERRIDE_SCORE. Packet loss of
# exactly 50% does not trigger the override, but is classified as an outage if otherwise flagged.
OUTAGE_OVERRIDE_CONDITION = (
    f"({_STATUS} = 'DOWN' OR coalesce(throughput_mbps, 1D) < 1 OR {_LOSS} > 50)"
)
OUTAGE_OVERRIDE_SCORE = -0.25
_OUT_OF_SERVICE = f"({_STATUS} = 'DOWN' OR {_THROUGHPUT} < 1 OR {_LOSS} >= 50)"

# Severity levels above LOW, most severe first.
_SEVERITY_RULES = {
    "CRITICAL": _OUT_OF_SERVICE,
    "HIGH": f"{_LOSS} >= 10 AND {_LATENCY} >= 150",
    "MEDIUM": f"{_LOSS} >= 3 OR {_LATENCY} >= 80",
}
NEEDS_TICKET = is_in("severity", ("HIGH", "CRITICAL"))

# Expressions that format each evidence line, keyed by column name.
EVIDENCE_LINES = {
    "_status": f"'network_status=' || {_STATUS}",
    "_users": f"'active_users=' || int({_USERS})",
    "_throughput": f"'throughput=' || {format_fixed_point(_THROUGHPUT, 1)} || ' Mbps'",
    "_latency": f"'latency=' || {format_fixed_point(_LATENCY, 1)} || ' ms'",
    "_loss": f"'packet_loss=' || {format_fixed_point(_LOSS, 1)} || '%'",
    "_signal": f"'signal=' || {format_fixed_point(_SIGNAL, 1)} || ' dBm'",
    "_cpu": f"'cpu=' || {format_fixed_point(_CPU, 1)} || '%'",
    "_memory": f"'memory=' || {format_fixed_point(_MEMORY, 1)} || '%'",
    "_load_note": f"' (utilization=' || {format_fixed_point(f'{UTILIZATION} * 100', 0)} || '%)'",
    "_baseline_note": f"' (baseline ~' || {format_fixed_point('baseline_throughput', 1)} || ')'",
}


@dataclass(frozen=True)
class Cause:
    name: str
    condition: str
    evidence: tuple[str, ...]
    action: str


# Causes in evaluation order; the last is the catch-all.
CAUSES = (
    Cause(
        "OUTAGE",
        _OUT_OF_SERVICE,
        ("_status", "_throughput", "_loss"),
        "Confirm that the mast has mains supply and a working uplink; "
        "send a crew if service cannot be restored remotely.",
    ),
    Cause(
        "HARDWARE",
        f"{_CPU} >= 80 AND {_MEMORY} >= 70",
        ("_cpu", "_memory", "_throughput", "_latency"),
        "Find out what is exhausting the unit's processor and memory; "
        "reboot it at a quiet hour and swap it if the strain returns.",
    ),
    Cause(
        "INTERFERENCE",
        f"{_SIGNAL} <= -100 AND {_LOSS} >= 3",
        ("_signal", "_loss", "_throughput"),
        "Scan the band for foreign transmitters and compare the cell's "
        "frequency plan and antenna alignment with those around it.",
    ),
    Cause(
        "CONGESTION",
        f"{UTILIZATION} >= 0.75D AND {_THROUGHPUT} < 0.75D * baseline_throughput"
        f" AND {_LATENCY} >= 50",
        ("_users || _load_note", "_throughput || _baseline_note", "_latency", "_loss"),
        "Move users to nearby cells that have room, and add capacity if the peak recurs.",
    ),
    Cause(
        "MULTIVARIATE_ANOMALY",
        "true",
        ("_latency", "_loss", "_throughput", "_users", "_signal"),
        "No single fault pattern fits; look at the cell's recent history "
        "to see which reading moved first.",
    ),
)


def severity(is_anomaly: str = "true") -> str:
    """Return the severity level of a measurement, or null if it is not anomalous."""
    branches = [
        (condition, quoted(level)) for level, condition in _SEVERITY_RULES.items()
    ]
    return f"IF({is_anomaly}, {case_when(branches, otherwise=quoted('LOW'))}, NULL)"


def baseline_throughput(learned_baseline: str = "NULL") -> str:
    """Return the cell's baseline throughput, or else the row's own, which rules out congestion."""
    return f"coalesce(nullif({learned_baseline}, 0D), greatest({_THROUGHPUT}, 1D))"


def possible_cause() -> str:
    """Return the first matching cause. Requires the metrics, capacity and ``baseline_throughput``."""
    return case_when((cause.condition, quoted(cause.name)) for cause in CAUSES)


def evidence() -> str:
    """Return an array of the ``EVIDENCE_LINES`` that support the row's ``possible_cause``."""
    return case_when(
        (_has_cause(cause), f"array({', '.join(cause.evidence)})") for cause in CAUSES
    )


def recommended_action() -> str:
    """Return the recommended action for the row's ``possible_cause``."""
    return case_when((_has_cause(cause), quoted(cause.action)) for cause in CAUSES)


def _has_cause(cause: Cause) -> str:
    return f"possible_cause = {quoted(cause.name)}"
