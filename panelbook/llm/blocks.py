"""Vectorized processing of a text column in blocks of about 1 MB, without splitting any text.

Only the texts are sent to Python workers, and there is no shuffle. In addition to the Arrow batch
from Spark, a task needs memory proportional to one block or its longest text, whichever is larger.
"""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelbook.llm.columns import get_all_columns, sanitize_text

BLOCK_BYTES = 1 << 20
LINE_FEED = ord("\n")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = make_byte_mask(b" \t\n\v\f\r")


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into ``(range_ids, positions)``, with one entry per position."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        ends - np.cumsum(lengths), lengths
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading 0, so any range sum is a difference of two entries."""
    totals = np.cumsum(values)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a pseudorandom bijection."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


class Block:
    """Texts in one UTF-8 byte array, each newline-terminated so that no word spans two texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.cast(pa.string())
        terminated = pc.binary_join_element_wise(self.texts, "", "\n")
        self.bounds = prefix_sums(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1])

    def __len__(self) -> int:
        return len(self.texts)

    def lowered(self) -> "Block":
        """Return a copy with ASCII letters lowercased, which preserves byte offsets."""
        return Block(pc.ascii_lower(self.texts))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be sorted."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )

    def code_points(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert sorted byte ranges to the code point ranges they overlap within each text."""
        char_counts = prefix_sums((self.data & 0xC0) != 0x80)
        text_offsets = char_counts[self.bounds[self.owners(starts)]]
        return (
            char_counts[starts + 1] - 1 - text_offsets,
            char_counts[ends] - text_offsets,
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substrings at sorted, non-overlapping byte ranges."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def sum_per_text(
        self, text_indices: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries for each text, or sum their ``counts`` if given."""
        return np.bincount(text_indices, counts, len(self)).astype(np.int64)

    def list_per_text(self, text_indices: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per text. ``text_indices`` must be sorted."""
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(self) + 1)), values
        )


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into row slices, one per block."""
    offsets = prefix_sums(pc.binary_length(texts).to_numpy())[:-1]
    block_starts = np.flatnonzero(np.diff(offsets // BLOCK_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(7 * BLOCK_BYTES))


def _map_and_release_memory(
    func: Callable[..., Iterable], batches: Iterable
) -> Iterator:
    """Yield the results of ``func`` for each batch, then release unused memory to the OS.

    Spark reuses Python workers across tasks. Their allocators would otherwise retain their peak
    allocation, and idle workers would starve active ones of memory.
    """
    for batch in batches:
        yield from func(batch)
        del batch
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            malloc_trim(0)


def map_text_batches(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of the ``text`` column, producing rows with ``schema``."""
    _set_default_batch_size(docs.sparkSession)
    texts_df = docs.select(sanitize_text().alias("text"))
    return texts_df.mapInArrow(partial(_map_and_release_memory, func), schema)


MetricsFunction = Callable[..., Mapping[str, object]]


def compute_text_metrics(
    metrics_factory: Callable[[], MetricsFunction],
    schema: str,
    text: str | Column,
    *extra_cols: Column,
) -> Column:
    """Compute metrics for each text and return them as a struct column with ``schema``.

    Each task calls ``metrics_factory`` once. The resulting function takes a block and the
    corresponding values of ``extra_cols``, and returns an array or list for each field.
    """
    _set_default_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def measure_batch(
        metrics_func: MetricsFunction, batch: pa.Array
    ) -> Iterator[pa.Array]:
        texts, *extra_arrays = batch.flatten()
        for row_slice in iter_block_slices(texts):
            metrics = metrics_func(
                Block(texts[row_slice]), *[values[row_slice] for values in extra_arrays]
            )
            columns = [
                to_arrow_array(metrics[field.name], field.type) for field in fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(return_type)
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _map_and_release_memory(
            partial(measure_batch, metrics_factory()), batches
        )

    input_cols = [sanitize_text(text), *extra_cols]
    return measure_texts(
        F.struct(*[column.alias(f"_{i}") for i, column in enumerate(input_cols)])
    )


def with_text_metrics(
    docs: DataFrame,
    metrics_factory: Callable[[], MetricsFunction],
    schema: str,
    *extra_cols: Column,
    text: str | Column = "text",
) -> DataFrame:
    """Add the :func:`compute_text_metrics` fields as columns, overwriting any of the same name."""
    passthrough_cols = get_all_columns(docs.drop(*StructType.fromDDL(schema).names))
    # Wrap the UDF in a generator so that filtering on a new column cannot make Spark run it twice.
    return docs.select(
        *passthrough_cols,
        F.inline(
            F.array(compute_text_metrics(metrics_factory, schema, text, *extra_cols))
        ),
    )
