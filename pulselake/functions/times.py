"""UTC timestamp arithmetic, independent of the Spark session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Options that make Spark's JSON and CSV writers format timestamps as 2025-03-05T01:00:00.000000+00:00.
ISO_OUTPUT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Extended ISO-8601. Captures the date (calendar, week or ordinal), the possibly partial time, and the UTC offset.
_ISO_INPUT_PATTERN = r"\A(\d{4}-(?:\d\d-\d\d|W\d\d-[1-7]|\d{3}))(\z|T\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)(Z|[+-]\d\d(?::\d\d)?)?\z"
_ISO_FULL_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_MIDNIGHT = "T00:00:00"


def utc_now() -> datetime:
    return datetime.now(UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    return dt - (dt - EPOCH) % interval


def ceil_datetime(dt: datetime, interval: timedelta) -> datetime:
    return dt + (EPOCH - dt) % interval


def lower_bound(epoch_micros: int) -> datetime | None:
    """Return a datetime at or before `epoch_micros`, or None for no bound. Spark's timestamp range exceeds Python's."""
    if epoch_micros < 0:
        return None
    return EPOCH + min(
        timedelta(microseconds=epoch_micros), datetime(9999, 1, 1, tzinfo=UTC) - EPOCH
    )


def floor_timestamp(ts: Column | str, interval: timedelta) -> Column:
    """Truncate `ts` to the start of its UTC bucket of length `interval`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def arrival_delay_seconds() -> Column:
    """Return the signed delay from event time to ingestion time in seconds, with microsecond precision."""
    return (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / 1e6


def arrived_within(max_delay: timedelta) -> Column:
    return arrival_delay_seconds() <= max_delay.total_seconds()


def parse_iso(column: str) -> Column:
    """Parse an extended ISO-8601 string into a timestamp, or null if invalid. The offset defaults to UTC."""
    date_part, time_part, offset = (
        f"regexp_extract({column}, r'{_ISO_INPUT_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    padded_time = f"replace({time_part}, ',', '.') || substr('{_MIDNIGHT}', length({time_part}) + 1)"
    normalized = f"{_calendar_date_sql(column)} || {padded_time} || if({offset} = '', 'Z', {offset})"
    iso_text = f"CASE WHEN {column} RLIKE r'{_ISO_FULL_PATTERN}' THEN {column} WHEN {date_part} != '' THEN {normalized} END"
    return F.expr(f"try_cast({iso_text} AS timestamp)")


def _calendar_date_sql(column: str) -> str:
    """Build SQL for the date of a well-formed ISO string as yyyy-mm-dd; null for an out-of-range week or ordinal day."""
    substr_ranges = ("1, 4", "7, 2", "10, 1", "6, 3")
    year, week, weekday, day_of_year = (
        f"try_cast(substr({column}, {substr_range}) AS int)"
        for substr_range in substr_ranges
    )
    week_one_anchor = f"make_date({year}, 1, 4)"
    week_date = f"date_add({week_one_anchor}, 7 * {week} + {weekday} - 8 - weekday({week_one_anchor}))"
    ordinal_date = f"date_add(make_date({year}, 1, 1), {day_of_year} - 1)"
    return f"""CASE
        WHEN contains({column}, 'W') THEN if(extract(YEAROFWEEK FROM {week_date}) = {year}, string({week_date}), NULL)
        WHEN {day_of_year} IS NOT NULL THEN if(year({ordinal_date}) = {year}, string({ordinal_date}), NULL)
        ELSE left({column}, 10) END"""
