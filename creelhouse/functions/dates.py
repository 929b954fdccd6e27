"""Date helpers for the warehouse calendar. Dates outside its range are treated as unknown."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from creelhouse.functions.sql import literal, literals

FIRST_DAY = date(1990, 1, 1)
LAST_DAY = date(2050, 12, 31)

# Calendar labels. Seasons follow the southern hemisphere, starting in December.
MONTHS = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)
WEEKDAYS = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")
SEASONS = ("Été", "Automne", "Hiver", "Printemps")
UNKNOWN_PERIOD = "Inconnu"


class Period(NamedTuple):
    """An inclusive range of calendar dates from ``first`` to ``last``."""

    first: date = FIRST_DAY
    last: date = LAST_DAY

    def holds(self, day: str) -> str:
        first, last = map(literal, self._clipped())
        return f"({day} >= {first} AND {day} <= {last})"

    def holds_key(self, key: str) -> str:
        first, last = (date_key(literal(day)) for day in self._clipped())
        return f"({key} >= {first} AND {key} <= {last})"

    def _clipped(self) -> tuple[date, date]:
        return max(self.first, FIRST_DAY), min(self.last, LAST_DAY)


CALENDAR = Period()


def calendar_date(day: str) -> str:
    """Return ``day`` if it is within the calendar range, otherwise null."""
    return f"IF({CALENDAR.holds(day)}, {day}, NULL)"


def date_key(day: str) -> str:
    """Convert a calendar date to a yyyymmdd integer key; null maps to the unknown member, -1."""
    return f"coalesce(year({day}) * 10000 + month({day}) * 100 + day({day}), -1)"


def date_from_key(key: str) -> str:
    """Convert a ``date_key`` back to a date, avoiding a join with the calendar dimension."""
    year = f"int({key} DIV 10000)"
    month = f"int({key} DIV 100 % 100)"
    return f"IF({key} > 0, make_date({year}, {month}, {key} % 100), NULL)"


def days_between(start: str, end: str) -> str:
    """Count days from ``start`` to ``end``; null if either is null or ``end`` is earlier."""
    return f"IF({end} >= {start}, datediff({end}, {start}), NULL)"


def month_name(day: str) -> str:
    return f"elt(month({day}), {literals(MONTHS)})"


def weekday_name(day: str) -> str:
    return f"elt(weekday({day}) + 1, {literals(WEEKDAYS)})"


def season(day: str) -> str:
    season_name = f"elt(int(month({day}) % 12 DIV 3) + 1, {literals(SEASONS)})"
    return f"coalesce({season_name}, {literal(UNKNOWN_PERIOD)})"


def subtract_one_year(day: date) -> date:
    """Return the same date one year earlier; 29 February falls back to the 28th."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)
