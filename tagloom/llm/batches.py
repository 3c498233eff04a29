"""Apply small NumPy functions to Arrow batches, buffering only a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 1 << 20
_BATCH_ELEMENTS = 1 << 19

Rows = Iterator[tuple]


def map_partitions(
    df: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, with numeric lists as NumPy arrays."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            func(row for batch in batches for row in batch_to_rows(batch)), arrow_schema
        )

    positional_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    return positional_df.mapInArrow(map_batches, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the resulting tuples into a DataFrame."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def batch_to_rows(batch: pa.RecordBatch | pa.Table) -> Rows:
    step = max(1, len(batch) * _SLICE_BYTES // max(1, batch.get_total_buffer_size()))
    for start in range(0, len(batch), step):
        yield from zip(
            *map(_column_to_list, batch.slice(start, step).columns), strict=True
        )


def rows_to_table(rows: Iterable[tuple], arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(rows_to_batches(rows, arrow_schema), arrow_schema)


def rows_to_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, num_elements = [], 0
    for row in rows:
        buffer.append(row)
        num_elements += len(row) + sum(
            len(value) for value in row if isinstance(value, Sized)
        )
        if num_elements >= _BATCH_ELEMENTS:
            yield _build_record_batch(buffer, arrow_schema)
            buffer, num_elements = [], 0
    if buffer:
        yield _build_record_batch(buffer, arrow_schema)


def column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _build_record_batch(rows: list[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    columns = map(pa.array, zip(*rows, strict=True), arrow_schema.types)
    return pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)


def _column_to_list(column: pa.Array | pa.ChunkedArray) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return [item.values.to_numpy() if item.is_valid else None for item in column]
    return column.to_pylist()
