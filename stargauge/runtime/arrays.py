"""Conversions between Arrow columns, NumPy arrays and small DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

# Kernels process chunks of about this many matrix elements, regardless of batch size.
ELEMENTS_PER_CHUNK = 1 << 19


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    elements = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return elements.reshape(len(vectors), len(vectors[0]) if len(vectors) else 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_sparse_vectors(
    num_features: int, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build a column of sparse ML vectors from CSR arrays; row i holds entries `offsets[i]:offsets[i + 1]`."""
    n_rows, offsets = len(offsets) - 1, offsets.astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, entries)
        for entries in (indices.astype(np.int32), values)
    )
    field_arrays = [
        pa.array(np.zeros(n_rows, np.int8)),
        pa.array(np.full(n_rows, num_features, np.int32)),
        *list_arrays,
    ]
    return pa.StructArray.from_arrays(field_arrays, VectorUDT.sqlType().names).cast(
        to_arrow_type(VectorUDT.sqlType())
    )


def row_chunks(
    n_rows: int, row_cells: int, chunk_cells: int = ELEMENTS_PER_CHUNK
) -> Iterator[slice]:
    """Yield slices that split `n_rows` rows of `row_cells` elements each into chunks of bounded size."""
    rows_per_chunk = max(1, chunk_cells // max(1, row_cells))
    for start in range(0, n_rows, rows_per_chunk):
        yield slice(start, min(start + rows_per_chunk, n_rows))


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, in order, into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def to_ragged_lists(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split flat `values` into an Arrow list column with list lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def packed_schema(dtypes: Mapping[str, type]) -> str:
    """Return a DDL schema with one binary column per array, so rows transfer to Python as a plain byte copy."""
    return ", ".join(f"{name} binary" for name in dtypes)


def pack(dtypes: Mapping[str, type], **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialise arrays into a single-row batch that matches `packed_schema`."""
    return pa.record_batch(
        {
            name: [arrays[name].astype(dtype, copy=False).tobytes()]
            for name, dtype in dtypes.items()
        }
    )


def unpack(
    batch: pa.RecordBatch, dtypes: Mapping[str, type]
) -> Iterator[dict[str, np.ndarray]]:
    """Deserialise each packed row into a dict of arrays."""
    for row in range(batch.num_rows):
        yield {
            name: np.frombuffer(batch[name][row].as_py(), dtype)
            for name, dtype in dtypes.items()
        }


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame, preserving row order. Reading it does not start a Python worker."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
