"""Cleaning and deriving columns with native Spark expressions.

Each ``*_of`` helper returns a ``Column``; each ``clean_*`` / ``add_*`` job
applies it across a whole DataFrame.  Casts are strict (ANSI): text that does
not parse stops the job instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"

# The seven amenity flags of the daily fact and the text each one looks for.
AMENITY_FLAGS = {
    "has_air_conditioning": "Air conditioning",
    "has_lockbox": "Lockbox",
    "has_keypad": "Keypad",
    "has_first_aid_kit": "First aid kit",
    "has_wifi": "Wifi",
    "has_heating": "Heating",
    "has_kitchen": "Kitchen",
}

NULL_KEY_MARKER = "_null_"


# A whole JSON array of strings.  Possessive quantifiers keep long lists off the stack.
_JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
JSON_STRING_ARRAY = rf"\A\s*+\[\s*+(?:{_JSON_STRING}\s*+(?:,\s*+{_JSON_STRING}\s*+)*+)?+\]\s*+\z"


def list_or_stop(text: str | Column) -> Column:
    """A filter condition: true for a JSON array of strings or NULL; any other text stops the job."""
    col = F.col(text) if isinstance(text, str) else text
    fine = F.coalesce(col.rlike(JSON_STRING_ARRAY), F.lit(True))
    bad = F.raise_error(F.concat(F.lit("not a JSON array of strings: "), F.left(col, F.lit(200)))).cast("boolean")
    return F.when(fine, F.lit(True)).otherwise(bad)


def decoded_list_of(text: str | Column) -> Column:
    """JSON array text to an array of names; text that is not a JSON array of
    strings stops the job."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(list_or_stop(col), F.from_json(col, "array<string>", {"mode": "FAILFAST"}))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- scalar expressions -----------------------------------------------------


def money_of(c: str | Column) -> Column:
    """``$1,234.00`` text to decimal(10,2): every ``$`` and ``,`` is removed."""
    return F.translate(_col(c), "$,", "").cast(MONEY_TYPE)


def date_of(c: str | Column) -> Column:
    """Date text to a date; NULL and ``''`` are missing, other text must parse."""
    return F.nullif(_col(c).cast("string"), F.lit("")).cast("date")


def float_of(c: str | Column) -> Column:
    """Decimal text to a double; NULL and ``''`` are missing."""
    return F.nullif(_col(c).cast("string"), F.lit("")).cast("double")


def flag_of(c: str | Column) -> Column:
    """``t`` / ``f`` in either case to a boolean; anything else is NULL."""
    v = F.lower(_col(c))
    return F.when(v == "t", F.lit(True)).when(v == "f", F.lit(False))


def timestamp_of(c: str | Column) -> Column:
    """Zone-less time text to a timestamp in the session zone (UTC)."""
    return _col(c).cast("timestamp")


def text_match_of(c: str | Column, term: str) -> Column:
    """Case-insensitive LIKE test of ``term`` anywhere in the text; NULL is false.

    Quote characters are removed from the term; ``%`` and ``_`` in it keep
    their LIKE meaning.
    """
    clean = term.replace("'", "").replace('"', "")
    # Backslash is LIKE's escape character; a backslash in the term is literal.
    pattern = "%" + clean.upper().replace("\\", "\\\\") + "%"
    return F.coalesce(F.upper(_col(c).cast("string")).like(pattern), F.lit(False))


def key_text_of(*cols: str | Column) -> Column:
    """Values as text joined by ``-``, with a fixed marker standing for NULL."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.concat_ws("-", *parts)


def surrogate_key_of(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the natural key's text."""
    return F.md5(key_text_of(*cols))


def nullable_key_of(c: str | Column) -> Column:
    """MD5 of one value, NULL when the value is NULL (a missing foreign key)."""
    return F.md5(_col(c).cast("string"))


def month_of(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def period_start_of(c: str | Column, part: str) -> Column:
    """First day of the day, week (Monday), month, quarter or year as a date."""
    part = part.lower()
    if part == "day":
        return F.to_date(_col(c))
    if part == "week":
        return F.trunc(_col(c), "week")
    if part in ("month", "quarter", "year"):
        return F.trunc(_col(c), part)
    raise ValueError(f"unknown period {part}")


def date_part_of(c: str | Column, part: str) -> Column:
    """Day, month, year, quarter, ISO week, day of year or day of week (Sunday 0)."""
    c = _col(c)
    parts = {
        "day": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "quarter": F.quarter,
        "week": F.weekofyear,
        "dayofyear": F.dayofyear,
    }
    if part == "dayofweek":
        return F.dayofweek(c) - 1
    if part not in parts:
        raise ValueError(f"unknown date part {part}")
    return parts[part](c)


def shifted_date_of(c: str | Column, n: int | Column, unit: str) -> Column:
    """Date plus ``n`` days, weeks, months or years (month ends clamp)."""
    n = (F.lit(n) if isinstance(n, int) else n).cast("int")
    c = _col(c)
    if unit == "day":
        return F.date_add(c, n)
    if unit == "week":
        return F.date_add(c, n * 7)
    if unit == "month":
        return F.add_months(c, n)
    if unit == "year":
        return F.add_months(c, n * 12)
    raise ValueError(f"unknown unit {unit}")


def date_difference_of(start: str | Column, end: str | Column, part: str) -> Column:
    """End minus start in days, weeks, months or years, counting boundaries crossed."""
    s, e = _col(start), _col(end)
    if part == "day":
        return F.datediff(e, s)
    if part == "week":
        return (F.datediff(F.trunc(e, "week"), F.trunc(s, "week")) / 7).cast("int")
    if part == "month":
        return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    if part == "year":
        return F.year(e) - F.year(s)
    raise ValueError(f"unknown part {part}")


def row_minimum_of(*cols: str | Column) -> Column:
    """Smallest of several values; NULL if any of them is NULL."""
    cs = [_col(c) for c in cols]
    all_present = cs[0].isNotNull()
    for c in cs[1:]:
        all_present = all_present & c.isNotNull()
    return F.when(all_present, F.least(*cs))


# --- whole-table jobs --------------------------------------------------------


def clean_money_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: money_of(c) for c in cols})


def clean_date_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: date_of(c) for c in cols})


def clean_float_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: float_of(c) for c in cols})


def clean_flag_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: flag_of(c) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def add_composite_key(df: DataFrame, cols: list[str], sep: str, name: str) -> DataFrame:
    """Join values with ``sep``; NULL in any part gives a NULL key."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return df.withColumn(name, F.concat(*parts))


def add_surrogate_key(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return df.withColumn(name, surrogate_key_of(*cols))


def add_text_match(df: DataFrame, col: str, term: str, name: str) -> DataFrame:
    return df.withColumn(name, text_match_of(col, term))


def add_amenity_flags(
    df: DataFrame, col: str, flags: Mapping[str, str] = AMENITY_FLAGS
) -> DataFrame:
    """One boolean per flag: the list's text contains the term, ignoring case."""
    return df.withColumns({name: text_match_of(col, term) for name, term in flags.items()})


def parse_json_list_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """JSON array text to ``array<string>``; text that is not such an array fails."""
    return df.withColumns({c: decoded_list_of(c) for c in cols})


def add_period_starts(df: DataFrame, col: str, parts: Iterable[str]) -> DataFrame:
    return df.withColumns({p: period_start_of(col, p) for p in parts})


def add_date_parts(df: DataFrame, col: str, parts: Mapping[str, str]) -> DataFrame:
    """``parts`` maps output column to part name."""
    return df.withColumns({name: date_part_of(col, p) for name, p in parts.items()})


def shift_dates(df: DataFrame, col: str, n: int, unit: str, name: str) -> DataFrame:
    return df.withColumn(name, shifted_date_of(col, n, unit))


def add_date_difference(df: DataFrame, part: str, start: str, end: str, name: str) -> DataFrame:
    return df.withColumn(name, date_difference_of(start, end, part))


def add_row_minimum(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return df.withColumn(name, row_minimum_of(*cols))
