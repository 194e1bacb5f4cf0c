"""Parse fields from web access logs in the combined log format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from tillroll.functions.moments import HOUR, MINUTE, make_utc_timestamp
from tillroll.functions.text import extract_after_prefix

# Regex for the combined log format, and the names of its nine capture groups.
LINE_PATTERN = r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"'
LINE_FIELDS = (
    "ip",
    "client",
    "remote_user",
    "date_text",
    "request",
    "status",
    "bytes",
    "referer",
    "agent",
)

SITE_HOST = "learn.example"
COURSE_PAGE_PREFIX = "/course/"

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_DATE_PATTERN = (
    r"\A\[\d\d/.../\d{4}:\d\d:\d\d:\d\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\]\z"
)


def parse_log_line(line: Column) -> Column:
    """Return the nine capture groups of the leftmost match as an array, all empty if there is no match.

    A single ``regexp_replace`` avoids nine ``regexp_extract`` calls. Newline is a safe delimiter because no
    group can contain one.
    """
    full_line_pattern = rf"\A(?:(?s:.*?){LINE_PATTERN})?(?s:.*)"
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(LINE_FIELDS) + 1)
    )
    return split(regexp_replace(line, full_line_pattern, replacement), "\n")


def request_moment(date_text: Column) -> Column:
    """Parse ``[dd/MMM/yyyy:HH:mm:ss +hhmm]`` to epoch seconds, or null if the format or date is invalid."""
    month = find_in_set(date_text.substr(5, 3), lit(_MONTHS))
    local_ts = make_utc_timestamp(
        date_text.substr(9, 4), month, date_text.substr(2, 2), date_text.substr(14, 8)
    )
    offset = (
        date_text.substr(24, 2).try_cast("int") * HOUR
        + date_text.substr(26, 2).try_cast("int") * MINUTE
    )
    return when(
        date_text.rlike(_DATE_PATTERN),
        local_ts - offset * when(date_text.contains("-"), -1).otherwise(1),
    )


def _request_part(request: Column, position: int) -> Column:
    part = substring_index(substring_index(request, " ", position), " ", -1)
    return when(request.rlike(r"\A[^ ]+ [^ ]+ [^ ]+\z"), part)


def request_method(request: Column) -> Column:
    """Return the HTTP method, or null unless the request line has exactly three parts."""
    return _request_part(request, 1)


def request_path(request: Column) -> Column:
    """Return the path without its query string, or null unless the request line has exactly three parts."""
    return substring_index(_request_part(request, 2), "?", 1)


def byte_count(text: Column) -> Column:
    """Parse the response size in bytes. Return null for ``-`` or anything else that is not 1 to 18 digits."""
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def referer_host(referer: Column) -> Column:
    """Return the lowercased host of an HTTP or HTTPS referer, otherwise an empty string."""
    return lower(regexp_extract(referer, r"\Ahttps?://([^/:?#]*)", 1))


def referer_path(referer: Column, host: str = SITE_HOST) -> Column:
    """Return the path of an internal referer without its query string, or null for any other referer."""
    return concat(
        lit("/"),
        substring_index(extract_after_prefix(referer, f"https://{host}/"), "?", 1),
    )
