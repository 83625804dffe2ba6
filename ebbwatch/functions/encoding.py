"""SQL expressions that encode attribute values as model features."""

from __future__ import annotations

from ebbwatch.functions.numbers import nan_as_null
from ebbwatch.functions.quoting import literal
from ebbwatch.schema import AMOUNTS, MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(map(literal, MISSING_TOKENS))


def missing_as_null(cell: str) -> str:
    """Return the CSV cell's value, or NULL if it is a missing-value token."""
    return f"IF({cell} IN ({_MISSING_TOKENS_SQL}), NULL, {cell})"


def encode_indicator(column: str, level: str | None) -> str:
    """Return 1 if the column equals `level`, else 0. The comparison is null-safe, so None matches NULL."""
    return f"CAST({column} <=> {literal(level)} AS INT)"


def as_double(column: str) -> str:
    """Cast a numeric column to double, converting NaN to NULL."""
    return nan_as_null(f"CAST({column} AS DOUBLE)")


def log_amount(amount: str) -> str:
    """Compute ln(1 + amount), clipping negative amounts to 0."""
    return f"log1p(greatest({amount}, 0D))"


def scaler_input(attribute: str, fill_value: str) -> str:
    """Prepare a numeric attribute for scaling: impute missing values, then log-transform it if it is an amount."""
    imputed = f"coalesce({as_double(attribute)}, {fill_value})"
    return log_amount(imputed) if attribute in AMOUNTS else imputed


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, or 0 for a zero-variance column."""
    return f"IF({stddev} > 0, ({value} - {mean}) / {stddev}, 0D)"
