"""Helpers for passing text and arrays between Spark and Python workers as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seriesmart.llm.arrays import runs, slices
from seriesmart.session import register_pickle_by_value
from seriesmart.sources.files import new_scratch_path

# Chunk size limit and fixed per-row overhead. An oversized text gets its own chunk, so task memory
# scales with the longest text rather than with the total input size.
CHUNK_BYTES, ROW_BYTES = 1 << 20, 512

BUCKETS_PER_PARTITION = 4
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
TextBatchFn = Callable[[list[bytes]], Sequence | np.ndarray | pa.Array]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def iter_chunks(batch: pa.RecordBatch, column_name: str) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into chunks bounded by the byte size of the given binary column."""
    sizes = pc.binary_length(batch[column_name]).to_numpy().astype(np.int64)
    return (batch[row_slice] for row_slice in slices(sizes + ROW_BYTES, CHUNK_BYTES))


def map_texts(
    text: Column | str, fn_factory: Callable[[], TextBatchFn], return_type: str
) -> Column:
    """Map each text to a value of the SQL type ``return_type`` using an Arrow UDF.

    ``fn_factory`` is called once per task and returns the function that maps a chunk of UTF-8 texts
    to their values.
    """
    register_pickle_by_value()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    fn_cache = []

    def process_batch(column: pa.Array) -> pa.Array:
        if not fn_cache:
            fn_cache.append(fn_factory())
        chunks = iter_chunks(pa.record_batch({"text": column}), "text")
        values = [
            pa.array(fn_cache[0](chunk["text"].to_pylist()), arrow_type)
            for chunk in chunks
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return arrow_udf(process_batch, return_type)(to_utf8_bytes(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` without requiring this package to be installed on the executors."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key_col: str) -> Batches:
    """Rebatch input sorted by ``key_col`` so no key spans batches. Groups must fit in memory."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = runs(batch[key_col].to_numpy())[0][-1]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert ``values`` to an Arrow binary array with ``lengths[i]`` elements in row ``i``."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def pack_by_key(
    key_col: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key, with each column's elements packed into a binary value.

    This lets Spark shuffle a few bytes per element instead of a full row.
    """
    order = np.argsort(keys, kind="stable")
    starts, lengths = runs(keys[order])
    packed = {
        name: to_binary_array(values[order], lengths)
        for name, values in columns.items()
    }
    return pa.record_batch({key_col: keys[order[starts]].astype(np.int64), **packed})


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column produced by ``pack_by_key`` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets for packed rows, based on the session's shuffle partitions."""
    return BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    The result survives executor loss and gives the planner accurate size statistics, so it is
    broadcast only when it is small. Spark cleans up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)
