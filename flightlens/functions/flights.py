"""Column expressions derived from a single flight record."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.text import parse_number

DELAY_THRESHOLD_MINUTES = 15


@dataclass(frozen=True)
class LabelRule:
    """Rule that labels a flight as delayed if its arrival delay exceeds ``late_minutes``.

    If ``inclusive`` is set, a delay of exactly ``late_minutes`` also counts.
    """

    late_minutes: float = DELAY_THRESHOLD_MINUTES
    inclusive: bool = False

    @property
    def name(self) -> str:
        """The rule identifier stored with labelled outputs, such as ``over_15`` or ``from_60``."""
        return f"{'from' if self.inclusive else 'over'}_{self.late_minutes:.15g}"

    def label(self, delay_minutes: Column) -> Column:
        return delay_label(delay_minutes, self.late_minutes, self.inclusive)


DEFAULT_LABEL_RULE = LabelRule()


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract ``month`` and ``day_of_week`` (Monday 1, Sunday 7) from a date, for use with ``withColumns``."""
    return {
        "month": F.month(date).cast("tinyint"),
        "day_of_week": (F.weekday(date) + 1).cast("tinyint"),
    }


def clock_time(text: Column) -> Column:
    """Parse an ``hhmm`` field as a number from 0 to 2400, returning null otherwise."""
    number = parse_number(text)
    return F.when(number.between(0, 2400), number)


def dep_hour(text: Column) -> Column:
    """Extract the hour from an ``hhmm`` field. Midnight written as 2400 is hour 24."""
    return F.floor(clock_time(text) / 100).cast("tinyint")


def minute_of_day(hhmm: Column) -> Column:
    """Convert an ``hhmm`` number to minutes since midnight."""
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def delay_label(
    delay_minutes: Column,
    threshold: float = DELAY_THRESHOLD_MINUTES,
    inclusive: bool = False,
) -> Column:
    """Return 1 if the delay exceeds the threshold (or equals it, if ``inclusive``), else 0."""
    return (
        delay_minutes >= threshold if inclusive else delay_minutes > threshold
    ).cast("tinyint")


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, else 0."""
    return day_of_week.isin(6, 7).cast("tinyint")


def route_key(origin: Column, dest: Column) -> Column:
    """Build the directed route key ``origin_dest``, using ``NA`` for a null airport."""
    return F.concat_ws(
        "_", F.coalesce(origin, F.lit("NA")), F.coalesce(dest, F.lit("NA"))
    )


def weather_condition(snow: Column, precipitation: Column) -> Column:
    """Classify weather as ``snow``, ``wet`` or ``dry``, in that priority; else ``unknown`` (null precipitation)."""
    return (
        F.when(snow > 0, "snow")
        .when(precipitation > 0, "wet")
        .when(precipitation.isNotNull(), "dry")
        .otherwise("unknown")
    )
