"""Calendar periods (days, months and years) in an explicit time zone.

Spark's `date_trunc`, `to_date` and `hour` use the session time zone. These expressions use epoch
microseconds instead, so UTC and local periods can be combined in one query plan and results do not
depend on the session configuration.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
LOCAL_ZONE = "Europe/Amsterdam"
GRAINS = ("day", "month", "year")

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are ambiguous and raise ValueError."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return timestamp.astimezone(timezone.utc)


def instant(timestamp: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return F.expr(f"timestamp_micros({to_micros(to_utc(timestamp) - EPOCH)})")


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds between two timestamp columns, unaffected by DST transitions."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the whole seconds between two timestamp columns."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 1000000")


def interval_start(column: str, interval: timedelta) -> Column:
    """Floor a timestamp column to the start of its fixed-length, epoch-aligned interval."""
    if interval <= timedelta(0):
        raise ValueError(f"an interval must be positive, not {interval}")
    micros_sql = f"unix_micros({column})"
    return F.expr(
        f"timestamp_micros({micros_sql} - pmod({micros_sql}, {to_micros(interval)}))"
    )


def to_local_time(column: str, zone: str = UTC) -> Column:
    """Convert a timestamp column to local time in `zone`, as TIMESTAMP_NTZ."""
    return F.expr(
        f"timestampadd(MICROSECOND, {_local_micros_sql(column, zone)}, TIMESTAMP_NTZ '1970-01-01')"
    )


def from_local_time(column: str, zone: str = UTC) -> Column:
    """Convert local time in `zone` to a timestamp, choosing the earlier one if it is ambiguous."""
    return F.expr(f"timestamp(concat(string({column}), ' {ZoneInfo(zone).key}'))")


def _local_micros_sql(column: str, zone: str) -> str:
    if zone == UTC:
        return f"unix_micros({column})"
    return f"unix_micros(from_utc_timestamp({column}, '{ZoneInfo(zone).key}'))"


@dataclass(frozen=True)
class Calendar:
    """Daily, monthly or yearly periods in one time zone, each identified by its start date."""

    grain: str
    zone: str = UTC

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")
        ZoneInfo(self.zone)

    def period_of(self, column: str) -> Column:
        """Return the period containing each timestamp in a column."""
        micros = _local_micros_sql(column, self.zone)
        per_day = to_micros(DAY)
        date_sql = f"date_from_unix_date(int(({micros} - pmod({micros}, {per_day})) div {per_day}))"
        return F.expr(
            date_sql if self.grain == "day" else f"trunc({date_sql}, '{self.grain}')"
        )

    def start_of(self, column: str) -> Column:
        """Return the timestamp of local midnight for each date in a column."""
        midnight = f"timestamp_seconds(unix_date({column}) * 86400L)"
        if self.zone == UTC:
            return F.expr(midnight)
        return F.expr(f"to_utc_timestamp({midnight}, '{self.zone}')")

    def period_at(self, timestamp: datetime) -> date:
        """Return the period containing a timestamp."""
        day = to_utc(timestamp).astimezone(ZoneInfo(self.zone)).date()
        if self.grain == "day":
            return day
        return day.replace(month=1 if self.grain == "year" else day.month, day=1)

    def start(self, period: date) -> datetime:
        """Return the start of a period in UTC."""
        return to_utc(datetime.combine(period, time(), ZoneInfo(self.zone)))

    def end(self, period: date) -> datetime:
        """Return the exclusive end of a period in UTC."""
        return self.start(self.shift(period, 1))

    def span_at(self, timestamp: datetime) -> tuple[datetime, datetime]:
        """Return the start and exclusive end of the period containing a timestamp."""
        return self.start(self.period_at(timestamp)), self.end(
            self.period_at(timestamp)
        )

    def shift(self, period: date, offset: int) -> date:
        """Shift a period forward by `offset` periods, or backward if negative."""
        return period + relativedelta(**{f"{self.grain}s": offset})


UTC_DAYS = Calendar("day")
UTC_MONTHS = Calendar("month")
