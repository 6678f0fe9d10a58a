"""Arrow UDF helpers for applying a native library, such as a tokenizer or compressor, per text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwise.llm.columns import PassthroughRows, named

# Bytes or list elements converted per slice. A slice may exceed this by one value of any size.
SLICE_SIZE = 1 << 20


def utf8(text_col: str) -> Column:
    """Cast a text column to binary, which unlike a string can pass invalid UTF-8 to Python."""
    return named(text_col).cast("string").cast("binary")


def decode_utf8(data: bytes | None) -> str:
    """Decode UTF-8 ``data``, replacing invalid bytes with U+FFFD and null with an empty string."""
    return (data or b"").decode(errors="replace")


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // SLICE_SIZE, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def with_computed_columns(
    df: DataFrame, value: Column, ddl: str, compute_fn: Callable
) -> DataFrame:
    """Add the columns declared in ``ddl`` from the tuple ``compute_fn`` returns for each ``value``.

    Only ``value``, which must be a binary or array column, is sent to Python, in Arrow batches.
    """
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                results = map(compute_fn, batch_slice.to_numpy(zero_copy_only=False))
                yield pa.array(list(results), arrow_type)
        # The worker outlives its task and would otherwise hold its buffers while other workers run.
        pa.default_memory_pool().release_unused()

    passthrough = PassthroughRows(df, value=value)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    computed = passthrough.frame.withColumn(
        "result", compute_batches.asNondeterministic()("value")
    )
    return passthrough.restore(
        computed, **{name: F.col("result")[name] for name in schema.names}
    )
