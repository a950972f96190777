"""Date and time expressions: day-first parsing of export text, the report clock and cutoff,
and the deadline status label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.text import WHITE_SPACE

_TIME = rf"(?: [0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}})?)?{WHITE_SPACE}*$"
# d.M.yyyy with '.', '/' or '-' used twice, then an optional time.
_DAY_FIRST = rf"(?U)^{WHITE_SPACE}*[0-9]{{1,2}}([./-])[0-9]{{1,2}}\1[0-9]{{4}}" + _TIME
# yyyy-MM-dd, then an optional time.
_ISO = rf"(?U)^{WHITE_SPACE}*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}" + _TIME


def parse_dayfirst(col: Column) -> Column:
    """Read export text as a local wall-clock timestamp (``timestamp_ntz``).

    Accepts ``d.M.yyyy`` (separator ``.``, ``/`` or ``-``, the same twice) or ``yyyy-MM-dd``,
    each optionally followed by one space and ``H:mm`` or ``H:mm:ss``. Impossible values
    (31 February, month 13, hour 24) and any other shape give null. Each value is read on its
    own; no format is guessed from other rows, and the session time zone plays no part.

    One pattern test per shape; the digit groups are split out once and assembled with
    ``try_make_timestamp_ntz``, which rejects impossible dates and times. The shape only picks
    which group is the year and which the day, so the digit groups stay outside conditional
    branches and are computed once per row. White space at the ends is part of the shapes, as
    stripping it first would take as long as all the rest."""
    parts = F.regexp_extract_all(col, F.lit("[0-9]+"), F.lit(0))
    iso = col.rlike(_ISO)
    day_first = col.rlike(_DAY_FIRST)

    def part(index: Column | int) -> Column:
        idx = F.lit(index) if isinstance(index, int) else index
        return F.coalesce(F.get(parts, idx).try_cast("int"), F.lit(0))

    second = part(5)
    # A text of neither shape, or second 60 (which make_timestamp would roll over), gives null.
    valid_second = F.when((iso | day_first) & (second < 60), second)
    return F.try_make_timestamp_ntz(
        part(F.when(iso, 0).otherwise(2)),
        part(1),
        part(F.when(iso, 2).otherwise(0)),
        part(3),
        part(4),
        valid_second,
    )


def next_cutoff(as_of: Column, days: int = config.CUTOFF_DAYS, hour: int = config.CUTOFF_HOUR) -> Column:
    """The calendar day ``days`` after ``as_of``'s date at ``hour``:00:00 (no weekend logic)."""
    day = F.date_add(F.to_date(as_of), days)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0))


def deadline_status(deadline: Column, as_of: Column, cutoff: Column) -> Column:
    """Label a deadline against the report clock, in order: null is unknown; at or before
    ``as_of`` is overdue; on the cutoff's date and not after the cutoff is due tomorrow by 16:00;
    anything else (later the same day included) is not overdue."""
    return (
        F.when(deadline.isNull(), F.lit(config.STATUS_UNKNOWN))
        .when(deadline <= as_of, F.lit(config.STATUS_OVERDUE))
        .when(
            (F.to_date(deadline) == F.to_date(cutoff)) & (deadline <= cutoff),
            F.lit(config.STATUS_DUE_TOMORROW),
        )
        .otherwise(F.lit(config.STATUS_NOT_OVERDUE))
    )


def report_label(as_of: Column, prefix: str = config.TITLE_PREFIX) -> Column:
    """Report title: the prefix followed by the report date as ``dd-MM-yyyy``."""
    return F.concat(F.lit(prefix), F.date_format(as_of, "dd-MM-yyyy"))


def wall_clock_instant(local: Column, zone: str) -> Column:
    """The instant at which a wall clock in ``zone`` (for example ``'+01:00'``) shows ``local``.

    Built from the fields, so the session time zone never shifts the value."""
    return F.make_timestamp(
        F.year(local), F.month(local), F.dayofmonth(local),
        F.hour(local), F.minute(local), F.date_part(F.lit("SECOND"), local),
        F.lit(zone),
    )


def local_to_utc(local: Column, offset_hours: int = config.LOCAL_UTC_OFFSET_HOURS) -> Column:
    """A local wall-clock ``timestamp_ntz`` at a fixed UTC offset as a UTC instant."""
    sign = "+" if offset_hours >= 0 else "-"
    return wall_clock_instant(local, f"{sign}{abs(offset_hours):02d}:00")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, for two wall-clock timestamps."""
    micros = F.unix_micros(wall_clock_instant(later, "UTC")) - F.unix_micros(wall_clock_instant(earlier, "UTC"))
    return micros / 1_000_000.0


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double, for two wall-clock timestamps."""
    return seconds_between(later, earlier) / 3600.0
