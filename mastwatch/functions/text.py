"""SQL helpers for string literals, conditional expressions and number formatting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` exactly matches one of ``choices``; null if ``value`` is null."""
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def first_failed_constraint(constraints: Mapping[str, str]) -> str:
    """Return the name of the first constraint that evaluates to false or null; null if all pass."""
    branches = (
        (f"({rule}) IS NOT TRUE", quoted(name)) for name, rule in constraints.items()
    )
    return case_when(branches)


def format_fixed_point(value: str, decimals: int) -> str:
    """Format to exactly ``decimals`` places with half-even rounding and no thousands separators."""
    return f"replace(format_number({value}, {decimals}), ',', '')"
