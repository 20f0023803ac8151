"""Building wide projections and aggregates as one SQL text.

A table with dozens of columns needs hundreds of expressions per profiling pass. Built
one ``Column`` at a time, each expression costs several Python-to-JVM calls; written as
one SQL text it is parsed in the JVM in a single call. The plans Catalyst produces are
the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A SQL literal for a Python value (text, number, boolean or None)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "'" + text + "'"


def _braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def select_sql(df: DataFrame, exprs: Sequence[str], where: str | None = None) -> DataFrame:
    """``SELECT exprs FROM df [WHERE ...]`` in one call; aggregates make it a global aggregate."""
    query = "SELECT " + ", ".join(_braces(e) for e in exprs) + " FROM {t}"
    if where:
        query += " WHERE " + _braces(where)
    return df.sparkSession.sql(query, t=df)


def stack_rows(one_row: DataFrame, rows: Sequence[Sequence[tuple[str, str]]]) -> DataFrame:
    """Turn a one-row frame into many rows: each entry of ``rows`` is a list of
    (field, SQL expression) pairs giving one output row."""
    structs = []
    for row in rows:
        structs.append("named_struct(" + ", ".join(f"'{name}', {expr}" for name, expr in row) + ")")
    return select_sql(one_row, [f"inline(array({', '.join(structs)}))"])
