"""Operators that add columns beside input columns of any name."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame],
           keep: Collection[str] = (), results: Collection[str] = ()) -> DataFrame:
    """What ``operator`` makes of ``docs``: the input's columns, then ``results``.

    The operator is given all columns in their order, but only those in ``keep``
    under their own names, so no name it uses can meet one of the input. Its other
    columns are dropped. An input column with the name of a result, in whatever
    case, gives way to it."""
    names = [c if c in keep else f"_input_{i}" for i, c in enumerate(docs.columns)]
    taken = {r.lower() for r in results}
    return operator(docs.toDF(*names)).select(
        *[F.col(n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in taken], *results)
