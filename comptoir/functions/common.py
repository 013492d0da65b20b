"""Column helpers shared by the jobs: time parameters, rounding, safe division."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir import DEFAULT_AS_OF

SALE_OK = "VALIDEE"
PENDING_REFUND = "EN_ATTENTE_APPROBATION"
ALLOWED_DISCOUNT_RATES = (0, 5, 10, 15, 20)  # discount rates a till may apply, in percent


def as_of_text(as_of) -> str:
    """Normalise an ``as_of`` parameter (text, date or datetime) to 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(as_of, dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    return str(as_of)


def ts(as_of) -> Column:
    """The instant ``as_of`` as a timestamp literal (UTC session)."""
    return F.lit(as_of_text(as_of)).cast("timestamp")


def day_of(as_of) -> Column:
    return F.to_date(ts(as_of))


def midnight(date_col: Column) -> Column:
    return date_col.cast("timestamp")


def clamp(value: int, low: int, high: int) -> int:
    return max(low, min(high, int(value)))


def safe_div(num: Column, den: Column, default=0.0) -> Column:
    """num / den, ``default`` when den is 0 or null (ANSI mode raises on /0)."""
    return F.coalesce(F.try_divide(num, den), F.lit(default))


def round_even(col: Column, places: int) -> Column:
    """Half-even rounding of a double (the rounding of Python's ``round``)."""
    return F.bround(col.cast("double"), places)


def round_up(col: Column, places: int) -> Column:
    """Half-up rounding (money, percentages of counts)."""
    return F.round(col, places)


def money(col: Column, precision: int = 22) -> Column:
    return col.cast(f"decimal({precision},2)")


def clip(col: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def parse_timestamp_or_null(text) -> Column:
    """Timestamp from user text; a malformed or missing value gives NULL (meaning: no filter)."""
    if text is None or str(text).strip() == "":
        return F.lit(None).cast("timestamp")
    return F.try_to_timestamp(F.lit(str(text).strip()))


def parse_date_or_none(text):
    """Python-side parse of a 'yyyy-MM-dd' parameter; malformed text is ignored (None)."""
    if text is None:
        return None
    if isinstance(text, dt.date):
        return text if not isinstance(text, dt.datetime) else text.date()
    try:
        return dt.date.fromisoformat(str(text).strip()[:10])
    except ValueError:
        return None


def as_of_date(as_of) -> dt.date:
    text = as_of_text(as_of)
    return dt.date.fromisoformat(text[:10])


def date_lit(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")
