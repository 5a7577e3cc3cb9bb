"""Order-date parsing and calendar attributes, all as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings after trimming: month first with '/' or '-' (one- or
# two-digit month and day, four-digit year), or ISO yyyy-MM-dd.
_MONTH_FIRST = r"^(\d{1,2})([/-])(\d{1,2})\2(\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def trim_space(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, _SURROUNDING_SPACE, "")


def parse_order_date(col: Column | str) -> Column:
    """The DATE an order-date text names, or null when it names none.

    Month always precedes day, so '13-01-2017' is null; so are impossible
    days ('2/30/2017'), two-digit years, words, empty text and time suffixes.
    """
    text = trim_space(F.col(col) if isinstance(col, str) else col)
    month_first = text.rlike(_MONTH_FIRST)
    iso = text.rlike(_ISO)
    year = F.when(month_first, F.regexp_extract(text, _MONTH_FIRST, 4)).when(
        iso, F.regexp_extract(text, _ISO, 1))
    month = F.when(month_first, F.regexp_extract(text, _MONTH_FIRST, 1)).when(
        iso, F.regexp_extract(text, _ISO, 2))
    day = F.when(month_first, F.regexp_extract(text, _MONTH_FIRST, 3)).when(
        iso, F.regexp_extract(text, _ISO, 3))
    canonical = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    # Year 0 has no calendar date; the strict parser rejects impossible days.
    return F.when(year.isNotNull() & (year != "0000"),
                  F.try_to_date(canonical, "yyyy-MM-dd"))


_TIME_OF_DAY = r"\s+([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$"
_MONTH_FIRST_SHORT = r"^(\d{1,2})([/-])(\d{1,2})\2(\d{4}|\d{2})$"
_NAMED_MONTH = r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
               "december"]


def parse_free_form_date(col: Column | str) -> Column:
    """The DATE a hand-written text names, or null when it names none.

    A time of day at the end is ignored. Of these spellings the first that fits and
    names a real date counts: month-day-year, yyyy-MM-dd, day-month-year (with
    ``/`` or ``-``, and years of two digits from 2000 on), and 'June 5, 2016'.
    """
    text = trim_space(F.regexp_replace(trim_space(F.col(col) if isinstance(col, str) else col), _TIME_OF_DAY, ""))

    def named(year: Column, month: Column, day: Column) -> Column:
        return F.when(year != "0000", F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"))

    short = [F.regexp_extract(text, _MONTH_FIRST_SHORT, i) for i in (1, 3, 4)]
    year = F.when(F.length(short[2]) == 2, F.concat(F.lit("20"), short[2])).otherwise(short[2])
    month = F.array_position(F.array(*map(F.lit, MONTH_NAMES)), F.lower(F.regexp_extract(text, _NAMED_MONTH, 1))).cast("string")
    return F.coalesce(
        F.when(text.rlike(_MONTH_FIRST_SHORT), named(year, short[0], short[1])),
        F.when(text.rlike(_ISO), named(*[F.regexp_extract(text, _ISO, i) for i in (1, 2, 3)])),
        F.when(text.rlike(_MONTH_FIRST_SHORT), named(year, short[1], short[0])),
        F.when(text.rlike(_NAMED_MONTH), named(F.regexp_extract(text, _NAMED_MONTH, 3), month, F.regexp_extract(text, _NAMED_MONTH, 2))))


def date_key(col: Column | str) -> Column:
    """The integer yyyyMMdd key of a date; null for a null date."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(col: Column | str) -> Column:
    """The date of an integer yyyyMMdd key."""
    key = F.col(col) if isinstance(col, str) else col
    return F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)


def calendar_columns(col: Column | str) -> dict[str, Column]:
    """The seventeen calendar attributes of a date, by output column name.

    Weeks are ISO-8601 while the year is the calendar year, so 2016-01-03
    is week 53 of 2016. The '_overall' numbers restart every year. Names
    are English.
    """
    d = F.col(col) if isinstance(col, str) else col
    day_of_week = (F.weekday(d) + 1).cast("bigint")
    iso_week = F.weekofyear(d).cast("bigint")
    month = F.month(d).cast("bigint")
    return {
        "date_id": date_key(d),
        "full_date": d,
        "day_of_week": day_of_week,
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_year": F.dayofyear(d).cast("bigint"),
        "day_name": F.date_format(d, "EEEE"),
        "day_abbrev": F.date_format(d, "EEE"),
        "weekday_flag": (F.weekday(d) < 5).cast("tinyint"),
        "week_of_year": iso_week,
        "week_overall": iso_week,
        "week_begin": F.date_sub(d, F.weekday(d)),
        "month": month,
        "month_overall": month,
        "month_name": F.date_format(d, "MMMM"),
        "month_abbrev": F.date_format(d, "MMM"),
        "quarter": F.quarter(d).cast("bigint"),
        "year": F.year(d).cast("bigint"),
    }


MICROS_PER_DAY = 86_400_000_000


def later_than_days_after(ts: Column, day: Column, days: int) -> Column:
    """True when the instant ``ts`` is more than ``days`` days after midnight UTC starting ``day``.

    Exact to the microsecond and independent of the session time zone.
    """
    return F.unix_micros(ts) - F.unix_date(day).cast("bigint") * MICROS_PER_DAY > days * MICROS_PER_DAY
