"""SQL expressions for parsing numeric strings and rounding numbers for display."""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType, DoubleType

from ebbwatch.functions.quoting import literal

_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?+[0-9]++"
_PLAIN_NUMBER = literal(rf"\A *+{_DIGITS} *+\z")
_WHOLE_NUMBER = literal(r"\A *+[+-]?+[0-9]++ *+\z")
_ANY_NUMBER = literal(rf"\A *+{_DIGITS}(?:{_EXPONENT})?+ *+\z")


def is_number_text(text: str) -> str:
    """Check whether a string is a decimal number, with optional sign, fraction, exponent and surrounding spaces."""
    return f"({text} RLIKE {_ANY_NUMBER})"


def parse_number(text: str, data_type: DataType) -> str:
    """Parse a string as an int, decimal or double, returning NULL on invalid input or overflow.

    Ints and decimals are rounded half away from zero without an intermediate floating-point
    conversion, so that 1.005 becomes 1.01.
    """
    double_expr = f"try_cast({text} AS DOUBLE)"
    if isinstance(data_type, DoubleType):
        return f"IF({is_number_text(text)} AND abs({double_expr}) < double('Infinity'), {double_expr}, NULL)"
    # Check the magnitude first: expanding an extreme exponent would stall or fail the task.
    bounded = f"CASE WHEN abs({double_expr}) < 1e-20 THEN '0' WHEN abs({double_expr}) < 1e20 THEN {text} END"
    digits = f"CASE WHEN {text} RLIKE {_PLAIN_NUMBER} THEN {text} WHEN {is_number_text(text)} THEN {bounded} END"
    if isinstance(data_type, DecimalType):
        return f"try_cast({digits} AS {data_type.simpleString()})"
    return (
        f"try_cast(try_cast({digits} AS DECIMAL(18, 0)) AS {data_type.simpleString()})"
    )


def parse_whole_number(text: str) -> str:
    """Parse a string with no decimal point or exponent as a bigint, returning NULL on invalid input or overflow."""
    return f"IF({text} RLIKE {_WHOLE_NUMBER}, try_cast({text} AS BIGINT), NULL)"


def nan_as_null(number: str) -> str:
    """Replace NaN with NULL."""
    return f"nanvl({number}, NULL)"


def deviation(number: str, sample: bool = False) -> str:
    """Compute the aggregate standard deviation, returning exactly 0 (no float error) for one row or equal values."""
    return f"IF(min({number}) < max({number}), {'stddev_samp' if sample else 'stddev_pop'}({number}), 0D)"


def to_money(number: str) -> str:
    """Convert a double to decimal(10,2), rounding half to even. Return NULL on overflow."""
    return (
        f"try_cast(try_cast(rint(({number}) * 100) AS BIGINT) * 0.01 AS DECIMAL(10, 2))"
    )


def to_percent(probability: str) -> str:
    """Convert a probability to a percentage, rounding half to even to two decimal places. NaN becomes NULL."""
    return f"rint({nan_as_null(probability)} * 100 * 100) / 100"
