"""Column expressions shared by the operators; all run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkb.config import NULL_TEXT

# A trimmed text that reads as a decimal number: digits with an optional point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode letters and digits; tokens of the hashing embedder and the extractive generator.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's `trim` removes only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    """Empty strings become NULL, as a CSV reader returns them."""
    return F.nullif(c, F.lit(""))


def to_int32(c: Column) -> Column:
    """Parse a value as a 32-bit integer.

    The value, as text with white space removed at both ends, must read as a decimal number
    (`45.7`, `1e2`); it is truncated toward zero. Other text and results outside 32 bits give
    NULL. Safe under ANSI mode: nothing here can raise.
    """
    s = strip_ws(c.cast("string"))
    d = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    in_range = (d > F.lit(INT32_MIN - 1.0)) & (d < F.lit(INT32_MAX + 1.0))
    return F.when(in_range, d.cast("int"))


def tokens(c: Column) -> Column:
    """Maximal runs of Unicode letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def md5_unit_interval(c: Column) -> Column:
    """First 8 hex digits of md5 of the text, read as unsigned and divided by 2^32."""
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def template_fields(template: str) -> list[str]:
    """Field names of a `{name}` / `{name:.2f}` template; doubled braces are literal."""
    return [name for _, name, _, _ in Formatter().parse(template) if name is not None]


def render_template(template: str, values: dict[str, Column] | None = None) -> Column:
    """Fill a template in one pass, so braces inside values stay as they are.

    `{name}` takes the value as text (NULL prints `unknown`); `{name:.Nf}` rounds a number to N
    decimals, exact halves to even. Fields come from `values`, else from the column of that name.
    """
    values = values or {}
    parts: list[Column] = []
    for literal, name, spec, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is None:
            continue
        col = values.get(name, F.col(name))
        if spec:
            if not (spec.startswith(".") and spec.endswith("f") and spec[1:-1].isdigit()):
                raise ValueError(f"unsupported format '{spec}' for field '{name}'")
            decimals = int(spec[1:-1])
            pattern = "0." + "0" * decimals if decimals else "0"
            text = F.call_function("format_number", col.cast("double"), F.lit(pattern))
        else:
            text = col.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_TEXT)))
    if not parts:
        return F.lit("")
    return F.concat(*parts)


def preview_list(texts: Column, width: int = 50) -> Column:
    """'Doc {i}: ' plus the first `width` code points and '...', joined by ' | '."""
    return F.array_join(
        F.transform(
            texts,
            lambda t, i: F.concat(
                F.lit("Doc "), (i + 1).cast("string"), F.lit(": "), F.substring(t, 1, width), F.lit("...")
            ),
        ),
        " | ",
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))
