"""DuckDB text expressions matching the cleaning rules, for the statements that check the views."""

from __future__ import annotations

from fourfold.functions.text import NULL_TOKENS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Unicode white space as in Java's (?U)\s, written for RE2.
WHITE_SPACE_SQL = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
NUMBER_SQL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def sql_tokens(c: str) -> str:
    """NULL when the column equals a null token."""
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END"


def sql_strip(expr: str) -> str:
    """Leading and trailing Unicode white space removed."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')"


def sql_number(expr: str) -> str:
    """A stripped plain decimal as DOUBLE, else NULL."""
    s = sql_strip(expr)
    return f"CASE WHEN regexp_matches({s}, '{NUMBER_SQL}') THEN TRY_CAST({s} AS DOUBLE) END"
