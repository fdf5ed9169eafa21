"""Common Log Format parsing.

A line parses when it matches the whole pattern below; host, timestamp text,
path and bytes are its groups 1 to 4. The zone offset is ignored and the
wall-clock time kept, so the result is a ``timestamp_ntz`` that does not depend
on the session time zone. An impossible date such as 31 February yields a null
time but keeps the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# host - - [dd/Mon/yyyy:HH:mm:ss +zone] "METHOD path HTTP/x.y" status bytes
ACCESS_LOG_PATTERN = (r'^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" '
                      r'\d+ (\d+)\z')

# Shape of the timestamp text: day/English month abbreviation/year:H:M:S.
LOG_TIME_PATTERN = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}\z"


def log_time(text: Column) -> Column:
    """Parse ``dd/MMM/yyyy:HH:mm:ss`` into a ``timestamp_ntz`` (null if impossible)."""
    day = F.try_to_date(F.substring(text, 1, 11), "dd/MMM/yyyy")
    return F.when(
        text.rlike(LOG_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.substring(text, 13, 2).cast("int"),
            F.substring(text, 16, 2).cast("int"),
            F.substring(text, 19, 2).cast("decimal(8,6)")))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows ``(host, datetime, path, bytes)`` of the lines that match."""
    line = F.col(line_col)
    return (lines
            .where(line.rlike(ACCESS_LOG_PATTERN))
            .select(F.regexp_extract(line, ACCESS_LOG_PATTERN, 1).alias("host"),
                    log_time(F.regexp_extract(line, ACCESS_LOG_PATTERN, 2)).alias("datetime"),
                    F.regexp_extract(line, ACCESS_LOG_PATTERN, 3).alias("path"),
                    F.regexp_extract(line, ACCESS_LOG_PATTERN, 4).try_cast("bigint").alias("bytes")))
