"""Typing of delivered text: integers and UTC instants, NULL when unparseable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer once surrounding blanks are trimmed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An ISO-8601 instant: date, 'T', time with optional fraction, then Z or an offset.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text, trimmed of blanks, is a base-10 integer that fits a BIGINT."""
    t = F.trim(_col(c))
    return t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull()


def int_text(c: Column | str) -> Column:
    """Trimmed text read as a BIGINT; anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def is_instant_text(c: Column | str) -> Column:
    """True when the text is an ISO-8601 instant that Spark can read."""
    t = _col(c)
    return t.rlike(INSTANT_TEXT) & t.try_cast("timestamp").isNotNull()


def utc_instant(c: Column | str) -> Column:
    """ISO-8601 text read as a TIMESTAMP instant; anything else gives NULL."""
    t = _col(c)
    return F.when(t.rlike(INSTANT_TEXT), t.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
