"""Apply NumPy functions to a DataFrame in Arrow batches of a few megabytes."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from posixpath import basename
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.filesystem import SharedPath
from tallyhouse.scratch import application_folder

Columns = dict[str, object]

TEXT_BYTES_PER_BATCH = 2**21

# By default Spark sends Python workers batches of up to 64 MB and holds several copies of each.
_ARROW_BYTES_PER_BATCH = 2**23

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Return a view of a list column, which must not contain nulls."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Return a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.of_binary(self.to_binary().take(indices), self.values.dtype)

    def to_binary(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def places(row_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and offset within that row, given the row lengths."""
    rows = np.repeat(np.arange(len(row_lengths)), row_lengths)
    return rows, np.arange(len(rows)) - (np.cumsum(row_lengths) - row_lengths)[rows]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive elements equal on all ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    app_dir = application_folder(spark)
    zip_path = f"{app_dir}/{basename(app_dir)}.zip"
    with _ship_lock:
        if zip_path in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        SharedPath(spark, zip_path).write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(zip_path)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of Arrow-convertible columns."""
    spark = df.sparkSession
    _ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BYTES_PER_BATCH)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size, excluding the last row, is within ``limit``."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return (batch[start:end] for start, end in pairwise([*starts.tolist(), len(sizes)]))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches bounded by the total size of the binary ``text`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"])
            yield from map(func, split_batch(batch, sizes, TEXT_BYTES_PER_BATCH))

    return map_partitions(df, process_slices, schema)
