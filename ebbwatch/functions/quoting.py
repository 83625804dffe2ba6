"""Quoting and escaping for Spark SQL identifiers and literals."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column name, which may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a value as a SQL string literal, a full-precision double or NULL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Escape "${...}" because Spark applies variable substitution before parsing the SQL.
        return "'" + escaped.replace("${", "$\\{") + "'"
    return f"CAST('{float(value)!r}' AS DOUBLE)"
