"""Column expressions shared by the operators.

All of them are built-in Spark expressions (JVM side, whole-stage codegen),
except ``case_fold``, a vectorised pandas UDF for Unicode case folding,
which Spark has no built-in for.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a DATE."""
    return F.trunc(col(ts), "month")


def month_ceiling(ts: str | Column) -> Column:
    """The timestamp itself when it lies on a month start, else the next month start."""
    t = col(ts)
    floor = F.date_trunc("month", t)
    return F.when(t == floor, t).otherwise(F.add_months(floor.cast("date"), 1).cast("timestamp"))


def epoch_millis(ts: str | Column) -> Column:
    return F.unix_millis(col(ts).cast("timestamp"))


def week_start(ts: str | Column) -> Column:
    """Monday (UTC) of the ISO week of a timestamp, as a DATE."""
    return F.date_trunc("week", col(ts)).cast("date")


def valid_login(login: str | Column = "login") -> Column:
    """A login that identifies a user: neither NULL nor empty."""
    c = col(login)
    return c.isNotNull() & (c != F.lit(""))


def drop_line_feeds(s: str | Column) -> Column:
    """Delete every U+000A; carriage returns and all other characters stay."""
    return F.replace(col(s), F.lit("\n"), F.lit(""))


def strip_url_templates(url: str | Column) -> Column:
    """Remove URI-template segments such as ``{/owner}`` from an API URL."""
    return F.regexp_replace(col(url), r"\{/[^}]*\}", "")


def is_json(text: str | Column) -> Column:
    """True when the text is exactly one valid JSON value.

    The text is parsed as the first field of an object. The field behind it is
    only reached if the value is valid and complete, and there are only two
    fields if the text holds one value.
    """
    framed = F.concat(F.lit('{"value":'), col(text), F.lit(',"end":1}'))
    parsed = F.from_json(framed, "value string, end int", {"allowSingleQuotes": "false"})
    return F.coalesce(parsed["end"].isNotNull() & (F.size(F.json_object_keys(framed)) == 2), F.lit(False))


def json_array_elements(body: str | Column) -> Column:
    """The elements of a JSON array as JSON texts; NULL unless the text is exactly one valid array.

    One parse does both: the text is read as the first of two arrays, and the
    second is only reached if the first is valid, complete and alone.
    """
    framed = F.concat(F.lit("["), col(body), F.lit(",[]]"))
    parsed = F.from_json(framed, "array<array<string>>", {"allowSingleQuotes": "false"})
    return F.when(col(body).rlike(r"^\s*\[") & (F.size(parsed) == 2), parsed[0])


def is_json_array(body: str | Column) -> Column:
    """True when the text is one valid JSON value, an array."""
    return json_array_elements(body).isNotNull()


def is_empty_json_array(body: str | Column) -> Column:
    """True for ``[]``, with any white space around and between."""
    return F.coalesce(col(body).rlike(r"^\s*\[\s*\]\s*$"), F.lit(False))


def is_json_object(body: str | Column) -> Column:
    """True when the text is one valid JSON value, an object."""
    return F.coalesce(col(body).rlike(r"^\s*\{"), F.lit(False)) & is_json(body)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(MICROS_PER_SECOND)


@F.pandas_udf(T.StringType())
def case_fold(s: pd.Series) -> pd.Series:
    """Unicode full case folding (``str.casefold``), NULL-preserving."""
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)
