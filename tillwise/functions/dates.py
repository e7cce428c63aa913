"""Invoice time parsing and calendar columns.

Times are naive wall-clock times (``timestamp_ntz``), so no session time zone enters
the result. Parsing is a pattern match plus ``try_make_timestamp_ntz``: a text is a
time only if it has one of the accepted shapes and names a real calendar instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice time layouts: M/d/yyyy H:mm (leading zeros optional) and yyyy-MM-dd HH:mm:ss.
US_LAYOUT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
ISO_LAYOUT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

INVOICE_DATE_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")


def _checked(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    # make_timestamp rolls second 60 into the next minute and accepts year 0; a parsed text may not.
    ok = (year >= 1) & (second < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def date_parts(text: Column) -> Column:
    """The numbers of an invoice time text, split on its separators.

    One separator character keeps the split on Java's fast path (no regex per row).
    Only the layout test decides whether the numbers form a time.
    """
    return F.split(F.translate(text, "-/:", "   "), " ")


def _fields(parts: Column) -> list[Column]:
    return [F.get(parts, i).try_cast("int") for i in range(6)]


def _parse_us(text: Column, parts: Column) -> Column:
    m, d, y, h, mi, _ = _fields(parts)
    return F.when(text.rlike(US_LAYOUT), _checked(y, m, d, h, mi, F.lit(0)))


def _parse_iso(text: Column, parts: Column) -> Column:
    y, m, d, h, mi, sec = _fields(parts)
    return F.when(text.rlike(ISO_LAYOUT), _checked(y, m, d, h, mi, sec))


def parse_invoice_date(text: Column, errors: str = "coerce", parts: Column | None = None) -> Column:
    """Invoice time text to ``timestamp_ntz``.

    ``errors='coerce'`` gives null for text in neither layout and keeps the row;
    ``errors='raise'`` fails the query on the first such non-null text. ``parts`` may
    pass ``date_parts(text)`` computed in an earlier projection, so the split runs
    once per row instead of once per field.
    """
    parts = date_parts(text) if parts is None else parts
    parsed = F.coalesce(_parse_us(text, parts), _parse_iso(text, parts))
    if errors == "coerce":
        return parsed
    if errors == "raise":
        return F.when(
            text.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("invoice_date is not a valid time: "), text)),
        ).otherwise(parsed)
    raise ValueError(f"errors must be 'coerce' or 'raise', not {errors!r}")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month, hour and calendar date of a naive time."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "invoice_day": F.to_date(ts),
    }


def month_period(ts: Column) -> Column:
    """Year-month bucket as zero-padded text, e.g. '2031-03' (from the calendar date,
    so no session time zone enters)."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def weekday_name(ts: Column) -> Column:
    """Full English day name, e.g. 'Monday' (``dayname`` would give only 'Mon')."""
    return F.date_format(F.to_date(ts), "EEEE")
