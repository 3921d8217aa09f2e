"""SQL expressions for strict parsing of raw text fields. Missing values parse as 0 and malformed values as null."""

# Accepted formats for timestamps (yyyy-MM-dd HH:mm:ss) and coordinates.
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
NUMBER_PATTERN = (
    r"^ *(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *\z"
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def epoch_ms(text: str, time_format: str | None = None) -> str:
    """Parse a UTC timestamp to epoch milliseconds, regardless of the session time zone.

    `time_format` is a Spark datetime pattern, for feeds that do not use yyyy-MM-dd HH:mm:ss.
    """
    if time_format is None:
        # TIMESTAMP_NTZ values convert to epoch seconds as if they were in UTC.
        ms = f"1000 * unix_timestamp(if({text} RLIKE r'{TIME_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL))"
    else:
        ms = (
            f"""unix_millis(try_to_timestamp(concat({text}, 'Z'), r"{time_format}X"))"""
        )
    return f"if({_is_missing(text)}, 0L, {ms})"


def parse_coordinate(text: str) -> str:
    """Parse a decimal number, NaN or Infinity, allowing surrounding spaces."""
    # Any other input the cast accepts starts with whitespace, ends in a non-digit or is hexadecimal.
    # Ruling those out first lets nearly all rows skip the slower regex.
    fast_check = f"""{text} >= '-' AND right({text}, 1) >= '0' AND right({text}, 1) <= '9'
        AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"""
    number = f"if({fast_check} OR {text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    return f"if({_is_missing(text)}, 0D, {number})"


def hours_between(start_ms: str, end_ms: str) -> str:
    """Return the number of hours between two timestamps, truncated toward zero."""
    return f"(({end_ms} - {start_ms}) div {HOUR_MS})"


def hour_of_day(ms: str) -> str:
    return f"int(pmod({ms}, {DAY_MS}) div {HOUR_MS})"


def hour_start(ms: str) -> str:
    return f"({ms} - pmod({ms}, {HOUR_MS}))"


def utc_day(ms: str) -> str:
    return f"date_from_unix_date(int(floor({ms} / {DAY_MS})))"


def _is_missing(text: str) -> str:
    return f"coalesce({text}, '') = ''"
