"""Adding computed columns to a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_batches(df: DataFrame, new: dict[str, str], start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Append the ``new`` columns (name to SQL type) that a batch function computes.

    ``start`` runs once per task and returns the function, so that it can set up
    caches there. A column of the table that has a new column's name is replaced.
    """
    df = df.drop(*new)
    added = T._parse_datatype_string(", ".join(f"`{name}` {kind}" for name, kind in new.items()))
    schema = T.StructType([*df.schema.fields, *added.fields])

    def run(batches):
        compute = start()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], [*batch.schema.names, *new])

    return df.mapInArrow(run, schema)
