"""File sinks. ``files`` joins the output to at most that many files without a
shuffle, keeping the order of rows; for more files, pass ``df.repartition(n)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _files(df: DataFrame, files: int | None) -> DataFrame:
    return df if files is None else df.coalesce(files)


def write_lines(df: DataFrame, path: str, line: Column, files: int | None = None,
                compression: str | None = None, mode: str = "overwrite") -> None:
    """Write one text line per row, built by the column expression ``line``.
    Row order within each file follows the frame's order."""
    out = _files(df.select(line.alias("value")), files).write.mode(mode)
    if compression:
        out = out.option("compression", compression)
    out.text(path)


def write_tab_separated(df: DataFrame, path: str, cols: Sequence[str], **kw) -> None:
    """``key<TAB>value`` style lines."""
    write_lines(df, path, F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]), **kw)


def write_json(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "overwrite", files: int | None = None) -> None:
    """JSON lines, plain or compressed (``gzip``)."""
    out = _files(df, files).write.mode(mode)
    if compression:
        out = out.option("compression", compression)
    out.json(path)


def write_json_arrays(df: DataFrame, path: str, cols: Sequence[str], **kw) -> None:
    """One JSON array per row, mixing types: ``["xkcd",5.2]``."""
    arr = F.array(*[F.col(c).cast("variant") for c in cols])
    write_lines(df, path, F.to_json(arr), **kw)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite",
              files: int | None = None) -> None:
    """CSV with or without a header line."""
    _files(df, files).write.mode(mode).option("header", header).csv(path)


def write_split(df: DataFrame, by: str, path: str, fmt: str = "json",
                mode: str = "overwrite") -> None:
    """Route rows to one folder per value of ``by`` in a single pass
    (``path/by=value``)."""
    df.write.mode(mode).partitionBy(by).format(fmt).save(path)


def write_sorted_within(df: DataFrame, path: str, key: str, files: int) -> None:
    """Hash-partition rows by ``key`` into ``files`` files, each sorted by key."""
    (df.repartition(files, key).sortWithinPartitions(key)
       .write.mode("overwrite").parquet(path))
