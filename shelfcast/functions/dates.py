"""Date utilities. Results depend only on the date, not on locale or time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    lit,
    month,
    to_date,
    unix_date,
    weekday,
)

from shelfcast.frequency import Frequency

SUNDAY = 6
ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# SQL templates for the date of each retail event in a given year. Thanksgiving is the fourth
# Thursday of November, i.e. the first one after the 21st, and Black Friday is the next day.
EVENT_DATES = {
    "black_friday": "next_day(make_date({year}, 11, 22), 'FRI')",
    "christmas": "make_date({year}, 12, 25)",
    "summer": "make_date({year}, 6, 21)",
    "winter": "make_date({year}, 12, 21)",
    "thanksgiving": "next_day(make_date({year}, 11, 21), 'THU')",
    "independence_day": "make_date({year}, 7, 4)",
}


def calendar_columns(date: str) -> dict[str, Column]:
    """Return day of week (Monday is 0), week of month (days 1 to 7 are week 1) and month."""
    return {
        "day_of_week": weekday(date),
        "week_of_month": F.expr(f"int((day({date}) + 6) div 7)"),
        "month_of_year": month(date),
    }


def countdown_columns(date: str) -> dict[str, Column]:
    """Return the days until the next occurrence of each retail event (0 on the event date)."""
    countdowns = {}
    for event, template in EVENT_DATES.items():
        this_year = template.format(year=f"year({date})")
        upcoming = template.format(year=f"year({date}) + int({this_year} < {date})")
        countdowns[f"days_till_{event}"] = F.expr(f"datediff({upcoming}, {date})")
    return countdowns


def week_end(date: Column | str) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week containing `date`."""
    return date_add(date, SUNDAY - weekday(date))


def period_end(date: str, frequency: Frequency) -> Column:
    """Return the end date of the period containing `date`."""
    return col(date) if frequency.days == 1 else week_end(date)


def is_on_grid(date: str, frequency: Frequency) -> Column:
    """Check whether `date` is a period end: any day for daily series, Sunday for weekly series."""
    return lit(True) if frequency.days == 1 else weekday(date) == SUNDAY


def count_grid_dates(start: str, end: str, frequency: Frequency) -> Column:
    """Count the period end dates between `start` and `end`, inclusive."""
    return floor(datediff(end, period_end(start, frequency)) / frequency.days) + 1


def add_periods(
    date: Column | str, periods: Column | int, frequency: Frequency
) -> Column:
    """Shift `date` forward by `periods` periods, or backward if negative."""
    return date_add(date, lit(periods * frequency.days).cast("int"))


def periods_between(
    start: Column | str, end: Column | str, frequency: Frequency
) -> Column:
    """Return the number of whole periods from `start` to `end`, negative if `end` is earlier."""
    return (datediff(end, start) / frequency.days).cast("int")


def date_block(date: Column | str, days: int) -> Column:
    """Return the index of the `days`-day bucket containing `date`, counted from the Unix epoch."""
    return floor(unix_date(date) / days)


def format_date(date: Column | str) -> Column:
    """Format `date` as a yyyy-MM-dd string."""
    return to_date(date).cast("string")


def parse_date(expr: str) -> str:
    """Return SQL that parses `expr` as a yyyy-MM-dd date, yielding null if it is invalid."""
    return f"CASE WHEN {expr} RLIKE r'{ISO_DATE}' THEN try_cast({expr} AS date) END"
