"""Text cleaning expressions.

Raw files arrive as text; these expressions turn null tokens into nulls, strip
Unicode white space and read numbers and dates strictly, without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that a CSV export uses for "missing"; an exact match becomes null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# The characters with the Unicode White_Space property, which (?U)\s matches.
WHITE_SPACE = ("\t", "\n", "\x0b", "\x0c", "\r", " ", "\x85", "\xa0", "\u1680", "\u2000", "\u2001", "\u2002",
               "\u2003", "\u2004", "\u2005", "\u2006", "\u2007", "\u2008", "\u2009", "\u200a", "\u2028", "\u2029",
               "\u202f", "\u205f", "\u3000")

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO date, optionally followed by a time with up to microseconds.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    """A Spark SQL string literal; characters outside printable ASCII, quotes and
    backslashes are written as unicode escapes."""
    body = "".join(ch if 32 <= ord(ch) < 127 and ch not in "'\\" else f"\\u{ord(ch):04x}" for ch in value)
    return f"'{body}'"


def _identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join(_sql_string(t) for t in NULL_TOKENS)
_SPACES_SQL = ", ".join(_sql_string(ch) for ch in WHITE_SPACE)


def clean_text(name: str, strip_edges: bool = True, default: str | None = None) -> Column:
    """A raw text column with null tokens as null, then ``default`` for nulls (if given), then
    stripped (if ``strip_edges``).

    The same rules as :func:`null_tokens` and :func:`strip`, written as one SQL expression:
    building it takes one call into the JVM instead of one per literal, and the optimizer
    still evaluates the IN lists as hash-set lookups.
    """
    col = _identifier(name)
    x = f"(CASE WHEN {col} IN ({_TOKENS_SQL}) THEN NULL ELSE {col} END)"
    if default is not None:
        x = f"coalesce({x}, {_sql_string(default)})"
    if strip_edges:
        x = (f"(CASE WHEN substring({x}, 1, 1) IN ({_SPACES_SQL}) OR substring({x}, -1, 1) IN ({_SPACES_SQL}) "
             f"THEN regexp_replace({x}, {_sql_string(_EDGE_SPACE)}, '') ELSE {x} END)")
    return F.expr(x)


def null_tokens(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """Null when the value equals a null token exactly, else the value unchanged."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    The regular expression only runs for values that start or end with white space;
    checking the two edge characters against a set is much cheaper for the rest.
    """
    c = _col(c)
    spaces = list(WHITE_SPACE)
    edge = F.substring(c, 1, 1).isin(spaces) | F.substring(c, -1, 1).isin(spaces)
    return F.when(edge, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def rstrip_commas(c: str | Column) -> Column:
    """Remove every trailing comma, leaving any white space before them."""
    return F.regexp_replace(_col(c), ",+$", "")


def to_number(c: str | Column) -> Column:
    """Stripped plain decimal as double, else null (``inf``, ``1d`` and ``1,000`` are not numbers)."""
    return number_of_stripped(strip(c))


def number_of_stripped(s: Column) -> Column:
    """Like :func:`to_number` for text that is already stripped."""
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def timestamp_of_stripped(s: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """Like :func:`to_timestamp_iso` for text that is already stripped."""
    iso = F.when(s.rlike(ISO_DATETIME), s.try_cast("timestamp_ntz"))
    if not extra_formats:
        return iso
    return F.coalesce(iso, *[F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz") for fmt in extra_formats])


def to_timestamp_iso(c: str | Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """Valid ISO date or date-time as ``timestamp_ntz``, else null (impossible dates included).

    Each value is parsed on its own. ``extra_formats`` (Spark datetime patterns such as
    ``MM/dd/yyyy``) are tried in order for values that are not ISO.
    """
    return timestamp_of_stripped(strip(c), extra_formats)
