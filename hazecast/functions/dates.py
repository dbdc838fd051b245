"""Calendar features and timestamp arithmetic, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    dayofyear,
    floor,
    lit,
    month,
    translate,
    trunc,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

# Weekday labels used in forecast output, starting with Monday.
DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")

_MICROSECOND = timedelta(microseconds=1)
_EXPORT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}[/-][0-9]{2}[/-][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def season(moment: Column | str) -> Column:
    """Return the season: 1 for Dec-Feb, 2 for Mar-May, 3 for Jun-Aug and 4 for Sep-Nov."""
    return (floor(month(moment) / 3) % 4 + 1).cast("int")


def weekday_name(moment: Column | str) -> Column:
    """Return the French weekday name."""
    return lit(list(DAY_NAMES))[weekday(moment)]


# Calendar features used by the models: weekday (Monday is 0), month, season and day of year.
CALENDAR_FEATURES = {
    "jour_semaine": weekday,
    "mois": month,
    "saison": season,
    "jour_annee": dayofyear,
}


def with_calendar_features(
    df: DataFrame,
    moment: str = "date_start",
    names: Iterable[str] = tuple(CALENDAR_FEATURES),
) -> DataFrame:
    """Add the calendar features in ``names``, derived from the timestamp column ``moment``."""
    return df.withColumns({name: CALENDAR_FEATURES[name](moment) for name in names})


def parse_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse a timestamp using ``time_format``, returning null for invalid input.

    The default format is ``yyyy/MM/dd HH:mm:ss``, with slashes or dashes.
    """
    if time_format:
        # Only the timezone-aware parser is lenient, so parse as UTC and then drop the time zone.
        utc_timestamp = try_to_timestamp(
            concat(text, lit("|Z")), lit(f"{time_format}|X")
        )
        return timestamp_literal("1970-01-01") + unix_micros(utc_timestamp) * lit(
            _MICROSECOND
        )
    return when(
        text.rlike(_EXPORT_TIME_PATTERN),
        translate(text, "/", "-").try_cast("timestamp_ntz"),
    )


def timestamp_literal(moment: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would apply the system time zone to a datetime."""
    return lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def period_start(moment: str, period: str) -> Column:
    """Truncate to the first date of the ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    day = col(moment).cast("date")
    return day if period == "day" else trunc(day, period)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def second_of_day(moment: str) -> Column:
    """Return the number of whole seconds since midnight."""
    return seconds_between(
        period_start(moment, "day").cast("timestamp_ntz"), col(moment)
    )
