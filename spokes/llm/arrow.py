"""Run Python on the executors over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from spokes.session import ship_package


def in_slices(batch: pa.RecordBatch, most: int | None) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices of equally many rows that hold ``most`` bytes on average; None keeps them together."""
    rows = batch.num_rows if most is None else batch.num_rows * most // max(1, batch.nbytes)
    for start in range(0, batch.num_rows, max(1, rows)):
        yield batch.slice(start, max(1, rows))


def map_columns(df: DataFrame, compute: Callable[[dict[str, list]], dict[str, list | pa.Array]],
                schema: str, most: int | None = None) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``df`` (Spark bounds a batch by rows and bytes).

    ``compute`` gets the batch's columns as lists by name and returns the new columns in
    the order of ``schema``.  With ``most`` it gets slices of about so many bytes instead, for
    work that takes many times the memory of its rows.
    """
    ship_package(df.sparkSession)
    types = _parse_datatype_string(schema)
    target = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, most):
                made = compute({name: column.to_pylist() for name, column in zip(rows.schema.names, rows.columns)})
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(made.values(), target)]
                yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, types)


def text_column(column: Column, compute: Callable[[list], list], kind: str) -> Column:
    """``compute`` applied to the values of a column, batch by batch, as a new column of type ``kind``."""
    arrow_type = to_arrow_type(_parse_datatype_string(kind))

    @F.arrow_udf(kind)
    def run(values: pa.Array) -> pa.Array:
        return pa.array(compute(values.to_pylist()), arrow_type)

    return run(column)
