"""Calendar expressions: month starts, ISO weekdays and Portuguese weekday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names used in the reports, Monday (ISO 1) to Sunday (ISO 7).
WEEKDAY_NAMES = ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.weekday(c) + 1).cast("int")


def weekday_name(iso_day: Column | str) -> Column:
    """Portuguese weekday name of an ISO weekday number."""
    c = F.col(iso_day) if isinstance(iso_day, str) else iso_day
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), c.cast("int"))


def wall_hours(start: str, end: str) -> Column:
    """Hours between two local timestamps as clocks show them, whatever the session's time zone."""
    def seconds(name: str) -> Column:
        return F.hour(name) * 3600 + F.minute(name) * 60 + F.extract(F.lit("SECOND"), F.col(name)).cast("double")

    return F.datediff(F.to_date(end), F.to_date(start)) * 24 + (seconds(end) - seconds(start)) / 3600


def wall_hour(name: str) -> Column:
    """A local timestamp cut to its hour, whatever the session's time zone."""
    return F.to_date(name).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(name))
