"""Text parsing and formatting of event times and comma-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.timecols import MS_PER_DAY, utc_wall_clock

# A valid event time: date, blank, clock time, optionally a dot and 1 to 6 ASCII digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Characters trimmed around a time text before it is tested: blank and tab.
TIME_TRIM_CHARS = " \t"
# Characters that force a comma-separated field into double quotes.
CSV_SPECIAL = '[,"\r\n]'
SESSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def trimmed_time_text(text: Column) -> Column:
    return F.trim(text, F.lit(TIME_TRIM_CHARS))


def parse_event_time_millis(text: Column) -> Column:
    """Epoch milliseconds (UTC) of a valid time text, else null.

    Valid: after trimming blanks and tabs, ``yyyy-MM-dd HH:mm:ss`` with an
    optional dot and 1-6 ASCII digits, naming a real calendar date with
    hour 00-23 and minute and second 00-59.  Finer digits than
    milliseconds are dropped.  No zone or session setting is involved.
    """
    s = trimmed_time_text(text)
    date = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    hh = F.substring(s, 12, 2).cast("int")
    mi = F.substring(s, 15, 2).cast("int")
    ss = F.substring(s, 18, 2).cast("int")
    frac = F.regexp_extract(s, r"\.([0-9]{1,6})\z", 1)
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0").cast("int")
    ok = s.rlike(EVENT_TIME_PATTERN) & date.isNotNull() & (hh <= 23) & (mi <= 59) & (ss <= 59)
    value = (
        F.unix_date(date).cast("long") * MS_PER_DAY
        + hh.cast("long") * 3_600_000
        + mi.cast("long") * 60_000
        + ss.cast("long") * 1_000
        + F.coalesce(millis, F.lit(0)).cast("long")
    )
    return F.when(F.coalesce(ok, F.lit(False)), value)


def time_text_problem(text: Column) -> Column:
    """``missing`` for null or blank text, ``malformed`` otherwise (for invalid texts)."""
    s = trimmed_time_text(text)
    return F.when(text.isNull() | (s == ""), F.lit("missing")).otherwise(F.lit("malformed"))


def empty_as_null(text: Column) -> Column:
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def csv_field(value: Column) -> Column:
    """A field as written in a comma-separated line: null is empty; a value holding a
    comma, double quote or line break is double-quoted with inner quotes doubled;
    anything else is written verbatim."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(CSV_SPECIAL), quoted).otherwise(text)


def csv_fields(line: Column) -> Column:
    """The fields of a comma-separated line as an array of texts, however many there are.

    Double-quoted fields are unquoted; an empty field without quotes is null.
    """
    written = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*(?:""[^"]*)*"|[^,]*)'), F.lit(1))
    inner = lambda field: F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = lambda field: field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.transform(written, lambda field: F.when(quoted(field), inner(field)).when(field != "", field))


def format_millis(ms: Column, legacy: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC; the legacy style drops trailing fraction
    zeros but keeps one digit (``08.0``, ``33.02``, ``43.424``)."""
    text = F.date_format(utc_wall_clock(ms), SESSION_TIME_FORMAT)
    if legacy:
        text = F.regexp_replace(text, "0{1,2}$", "")
    return text
