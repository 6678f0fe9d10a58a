"""Helpers for applying NumPy or Python functions to DataFrames in Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Rows = pa.RecordBatch | pa.Table


def as_matrix(rows: Rows, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a float64 matrix with shape (columns, rows)."""
    matrix = np.empty((len(columns), rows.num_rows))
    for matrix_row, name in zip(matrix, columns, strict=True):
        matrix_row[:] = rows[name].to_numpy(zero_copy_only=False)
    return matrix


def with_batch_columns(
    df: DataFrame,
    ddl: str,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``ddl``; ``batch_fn`` returns one array per column.

    Unlike a scalar UDF, ``batch_fn`` processes each row exactly once regardless of how its result
    is used, and the ``consumed`` columns are not buffered or sent back to the JVM.
    """
    new_fields = StructType.fromDDL(ddl).fields
    passthrough_fields = [field for field in df.schema if field.name not in consumed]
    passthrough_cols = [field.name for field in passthrough_fields]
    new_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = batch.select(passthrough_cols)
            for (name, arrow_type), values in zip(
                new_types.items(), batch_fn(batch), strict=True
            ):
                result = result.append_column(name, pa.array(values, arrow_type))
            yield result

    return df.mapInArrow(append_columns, StructType(passthrough_fields + new_fields))
