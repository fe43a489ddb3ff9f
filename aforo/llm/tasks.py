"""Python functions over a text column that keep state for a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def per_task(build: Callable[[], Callable], returns: StructType | str, block: int = 0) -> Callable:
    """A column function that applies ``build()`` to every value.

    ``build`` runs once in each task, to load models and set up caches. With a
    ``StructType`` the function it returns gives a tuple of the fields. With
    ``block`` that function takes a list of at most so many values, and gives
    a list.
    """

    def apply(each: Callable, values: list) -> list:
        if not block:
            return [each(v) for v in values]
        return [found for i in range(0, len(values), block) for found in each(values[i : i + block])]

    if isinstance(returns, StructType):
        names = returns.names

        def rows(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            each = build()
            for values in batches:
                found = apply(each, values.tolist())
                columns = zip(*found, strict=True) if found else [[] for _ in names]
                yield pd.DataFrame({n: pd.Series(c, dtype=object) for n, c in zip(names, columns, strict=True)})

        return F.pandas_udf(rows, returns).asNondeterministic()

    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        each = build()
        for values in batches:
            yield pd.Series(apply(each, values.tolist()), dtype=object)

    return F.pandas_udf(column, returns).asNondeterministic()
