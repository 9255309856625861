"""Time parsing and duration expressions.

Extract files carry times as text such as ``7/7/2108 0:29``. Parsing is
lenient (unreadable text gives NULL instead of failing the job) but exact:
the whole text must match and the date must exist. All times are read in
UTC regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark.functions.numeric import floor_div

# Text forms of times.
EXTRACT_TIME_PATTERN = "M/d/yyyy H:mm"          # batch extracts, 2-digit minute
EXTRACT_TIME_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
LINE_TIME_PATTERN = "M/d/yyyy H:m"              # raw patient lines, 1-2 digit minute
LINE_TIME_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"
MESSAGE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"    # vital-sign messages
MESSAGE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

SECONDS_PER_DAY = 86400
SECONDS_PER_JULIAN_YEAR = 31557600   # 365.25 days, used for age at admission
DAYS_PER_GREGORIAN_YEAR = 365.2425   # used for age at death


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, pattern: str, regex: str | None = None) -> Column:
    """Parse text with a datetime pattern in UTC; NULL when it does not match.

    The zone is appended to the text so the result does not depend on
    ``spark.sql.session.timeZone``. ``regex`` (optional) must match the whole
    text first, which pins digit counts the pattern alone would accept.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" UTC")), F.lit(pattern + " VV"))
    if regex is None:
        return parsed
    return F.when(c.rlike(regex), parsed)


def parse_extract_time(c) -> Column:
    """``M/d/yyyy H:mm`` extract time (1-2 digit month, day, hour; 2-digit minute)."""
    return parse_timestamp(c, EXTRACT_TIME_PATTERN, EXTRACT_TIME_REGEX)


def parse_line_time(c) -> Column:
    """``M/d/yyyy H:m`` time of a raw patient line (1-2 digit minute too)."""
    return parse_timestamp(c, LINE_TIME_PATTERN, LINE_TIME_REGEX)


def parse_message_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` time of a vital-sign message."""
    return parse_timestamp(c, MESSAGE_TIME_PATTERN, MESSAGE_TIME_REGEX)


def utc_day_number(c) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date."""
    return floor_div(F.unix_seconds(_col(c)), F.lit(SECONDS_PER_DAY))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(utc_day_number(c).cast("int"))


def length_of_stay(admit, disch) -> Column:
    """Calendar days from the admit date to the discharge date (may be negative).

    23:59 to 00:01 the next day is 1; 00:01 to 23:59 the same day is 0.
    """
    return (utc_day_number(disch) - utc_day_number(admit)).cast("int")


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (exact)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between(start, end) -> Column:
    """Signed seconds from ``start`` to ``end``, fractions of a second included."""
    return micros_between(start, end) / F.lit(1000000.0)


def days_between(start, end) -> Column:
    """Signed, fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / F.lit(float(SECONDS_PER_DAY))


def age_at_admission(dob, admit) -> Column:
    """Elapsed years over a 365.25-day year, unrounded and uncapped."""
    return seconds_between(dob, admit) / F.lit(float(SECONDS_PER_JULIAN_YEAR))


def whole_days_between(start, end) -> Column:
    """Elapsed whole days, rounded down (a minute short of a day is 0; -1 minute is -1)."""
    return floor_div(micros_between(start, end), F.lit(SECONDS_PER_DAY * 1000000))


def age_at_death(dob, dod) -> Column:
    """Whole elapsed days from birth to death over a 365.2425-day year."""
    return whole_days_between(dob, dod) / F.lit(DAYS_PER_GREGORIAN_YEAR)


def utc_year(c) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(c))


def birth_year(dob) -> Column:
    """Year of birth (UTC)."""
    return utc_year(dob)


def utc_hour_start(c) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(_col(c)), F.lit(3600)) * 3600)
