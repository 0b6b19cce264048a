"""Time conversions that do not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

# ISO-8601 instant with a mandatory offset and an optional fraction of up to six digits.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)$"


def iso_to_ts(col: Column, what: str = "ingested_at") -> Column:
    """Parse ISO-8601 text with an offset into an instant.

    The fraction is optional and the offset is honoured.  NULL stays NULL; text
    that is not such an instant stops the query with an error instead of
    silently becoming NULL.
    """
    parsed = F.try_to_timestamp(col)
    valid = col.rlike(ISO_INSTANT_PATTERN) & parsed.isNotNull()
    return (
        F.when(col.isNull(), F.lit(None).cast("timestamp"))
        .when(valid, parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what} instant: "), col)).cast("timestamp"))
    )


def floor_div(col: Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((col - F.pmod(col, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of a date, as lake partition values."""
    return (
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_DAY)


def iso_stamp(run_at: datetime) -> str:
    """ISO-8601 UTC text of a batch instant: seconds, a fraction only when non-zero, then +00:00."""
    if run_at.tzinfo is None:
        raise ValueError("run_at must be timezone-aware")
    return run_at.astimezone(timezone.utc).isoformat()


def iso_text(ts: Column) -> Column:
    """The text of :func:`iso_stamp` for a timestamp column, whatever the session time zone."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    second, fraction = floor_div(micros, MICROS_PER_SECOND), F.pmod(micros, F.lit(MICROS_PER_SECOND))
    clock = F.format_string(
        "T%02d:%02d:%02d", floor_div(second, 3600), F.pmod(floor_div(second, 60), F.lit(60)), F.pmod(second, F.lit(60))
    )
    after = F.when(fraction > 0, F.format_string(".%06d", fraction)).otherwise("")
    return F.concat(utc_date(ts).cast("string"), clock, after, F.lit("+00:00"))


def ts_literal(instant: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def epoch_micros(instant: datetime) -> int:
    """Exact microseconds since the epoch of an aware datetime."""
    if instant.tzinfo is None:
        raise ValueError("instant must be timezone-aware")
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
