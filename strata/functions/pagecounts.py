"""Hourly page-view lines: ``language title views bytes``.

A line is well formed when, trimmed, it splits on whitespace runs into exactly
four fields and the last two are unsigned integers that fit a long. Quote
characters are ordinary characters, so a title may begin with an unclosed
quote (a CSV reader with default quoting would swallow the rest of the line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import WHITESPACE_CLASS

_WS = "[" + WHITESPACE_CLASS + "]"
_FIELD = "([^" + WHITESPACE_CLASS + "]+)"
PAGECOUNT_PATTERN = (f"^{_WS}*{_FIELD}{_WS}+{_FIELD}{_WS}+(\\d+){_WS}+(\\d+){_WS}*$")

MAIN_PAGE = "Main_Page"
SPECIAL_PREFIX = "Special:"


def hour_of_file(file_name: Column) -> Column:
    """Characters 12 to 22 of ``pagecounts-yyyyMMdd-HHmmss.gz``: ``yyyyMMdd-HH``.
    Files stamped a second past the hour fall into the same hour."""
    return F.substring(file_name, 12, 11)


def parse_pagecount_lines(raw: DataFrame) -> DataFrame:
    """All rows of ``(file_name, line)`` with the parsed fields added and
    ``well_formed`` telling whether the line parsed."""
    line = F.col("line")
    views = F.regexp_extract(line, PAGECOUNT_PATTERN, 3).try_cast("bigint")
    size = F.regexp_extract(line, PAGECOUNT_PATTERN, 4).try_cast("bigint")
    matched = line.rlike(PAGECOUNT_PATTERN)
    return raw.select(
        "file_name", "line",
        hour_of_file(F.col("file_name")).alias("hour"),
        F.regexp_extract(line, PAGECOUNT_PATTERN, 1).alias("language"),
        F.regexp_extract(line, PAGECOUNT_PATTERN, 2).alias("title"),
        views.alias("views"), size.alias("bytes"),
        (matched & views.isNotNull() & size.isNotNull()).alias("well_formed"))


def pagecounts(raw: DataFrame) -> DataFrame:
    """Well-formed lines as ``(hour, language, title, views, bytes)``."""
    return (parse_pagecount_lines(raw).where("well_formed")
            .select("hour", "language", "title", "views", "bytes"))


def is_ordinary_page(title: Column) -> Column:
    """Not the main page and not a special page (case-sensitive)."""
    return (title != F.lit(MAIN_PAGE)) & ~title.startswith(SPECIAL_PREFIX)


def is_article(language: Column, title: Column, lang: str = "en") -> Column:
    """An ordinary page of the given language (exact match)."""
    return (language == F.lit(lang)) & is_ordinary_page(title)
