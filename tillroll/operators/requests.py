"""Parse raw access log lines into typed requests, for batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    nullif,
    timestamp_seconds,
    when,
)

from tillroll.functions.moments import format_date
from tillroll.functions.records import is_non_empty
from tillroll.functions.text import extract_after_prefix
from tillroll.functions.weblog import (
    COURSE_PAGE_PREFIX,
    LINE_FIELDS,
    byte_count,
    parse_log_line,
    request_method,
    request_moment,
    request_path,
)
from tillroll.operators.columns import with_pushdown_barrier


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """Add ``matched`` and the nine string fields of each ``log_line``, which are null for unmatched lines."""
    groups = col("groups")
    matched = coalesce(get(groups, LINE_FIELDS.index("status")) != "", lit(False))
    fields = {
        name: when(matched, get(groups, index))
        for index, name in enumerate(LINE_FIELDS)
    }
    parsed_lines = with_pushdown_barrier(lines, groups=parse_log_line(col("log_line")))
    return parsed_lines.withColumns({"matched": matched, **fields}).drop("groups")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's typed fields and a rejection ``reason``: ``no match``, ``bad date``, or null if valid."""
    event_time = col("moment")
    timestamped_lines = with_pushdown_barrier(
        extract_log_fields(lines), moment=request_moment(col("date_text"))
    )
    return timestamped_lines.withColumns(
        {
            "reason": when(~col("matched"), "no match").when(
                event_time.isNull(), "bad date"
            ),
            "day": format_date(event_time),
            "request_time": timestamp_seconds(event_time),
            "ip": nullif("ip", lit("")),
            "userid": nullif("remote_user", lit("-")),
            "method": request_method(col("request")),
            "path": request_path(col("request")),
            "status": col("status").try_cast("int"),
            "bytes": byte_count(col("bytes")),
        }
    )


def parse_valid_requests(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields, keeping those that match the log format and have a valid date."""
    return parse_lines(lines).filter(isnotnull("moment"))


def extract_course_views(lines: DataFrame) -> DataFrame:
    """Return course page requests, with the path after the course prefix as ``courseid``."""
    # A cheap substring filter discards most lines before they are matched against the log format.
    requests = parse_valid_requests(
        lines.filter(col("log_line").contains(f" {COURSE_PAGE_PREFIX}"))
    )
    return requests.withColumn(
        "courseid", extract_after_prefix(col("path"), COURSE_PAGE_PREFIX)
    ).filter(is_non_empty("courseid"))
