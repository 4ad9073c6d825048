"""Safe arithmetic expressions that guard against errors and non-finite values."""

from __future__ import annotations


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Replace null, infinite and NaN values with ``default``. Spark orders NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, {default})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_half_up(value: str, decimals: int) -> str:
    """Round half up to ``decimals`` places, tolerating accumulated floating-point error."""
    return f"round(round({value}, 10), {decimals})"
