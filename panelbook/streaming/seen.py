"""Deduplication across micro-batches, at a cost that does not grow with the stream's history.

Records can arrive arbitrarily late, so a watermark cannot expire the deduplication state. The job's
own tables serve as that state. IDs increase over time, so few earlier batches can hold a given ID.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook import files
from panelbook.sources.tables import empty_table
from panelbook.streaming.tables import AppendTable

# Inclusive (min, max) bounds of a set of record IDs.
IdRange = Sequence[int]

_FULL_ID_RANGE = (-(2**63), 2**63 - 1)
_RECORD_ID_SCHEMA = "record_id bigint"


class RecordTable(AppendTable):
    """An append-only table that supports ``record_id`` lookups without listing every batch.

    Each batch writes its min/max ID to a sidecar file. Every second batch also stores the range of
    the last two batches, every fourth that of the last four, and so on, so a lookup can skip long
    spans of batches in one step.
    """

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and its ID range statistics, and return the written rows."""
        written_df = super().write(df, batch_id)
        min_id, max_id = written_df.agg(F.min("record_id"), F.max("record_id")).first()
        range_by_span = {1: None if min_id is None else (min_id, max_id)}
        span = 1
        while (batch_id + 1) % (2 * span) == 0:
            child_ranges = self._id_range(batch_id - span, span), range_by_span[span]
            bounds = [
                bound for id_range in child_ranges if id_range for bound in id_range
            ]
            span *= 2
            range_by_span[span] = (min(bounds), max(bounds)) if bounds else None
        files.write_text(self.spark, self._note(batch_id), json.dumps(range_by_span))
        return written_df

    def ids_within(self, ranges: Sequence[IdRange], before: int) -> DataFrame:
        """Return the IDs in any of ``ranges`` that were written prior to batch ``before``."""
        paths = list(map(self._partition, self._batches_touching(ranges, before)))
        if not paths:
            return empty_table(self.spark, _RECORD_ID_SCHEMA)
        is_in_range = reduce(
            or_, [F.col("record_id").between(*bounds) for bounds in ranges]
        )
        return (
            self.spark.read.schema(_RECORD_ID_SCHEMA)
            .parquet(*paths)
            .filter(is_in_range)
        )

    def _batches_touching(
        self, ranges: Sequence[IdRange], before: int
    ) -> Iterator[int]:
        """Yield batches that may overlap ``ranges``.

        Scans backwards by the longest indexed spans, halving those that overlap only partially.
        """
        span = before & -before
        while before > 0:
            bounds = self._id_range(before - 1, span)
            if bounds and any(
                low <= bounds[1] and bounds[0] <= high for low, high in ranges
            ):
                if span > 1 and not any(
                    low <= bounds[0] and bounds[1] <= high for low, high in ranges
                ):
                    span //= 2
                    continue
                yield from range(before - span, before)
            before -= span
            span = before & -before

    def _id_range(self, last_batch_id: int, span: int) -> IdRange | None:
        """Return the ID range of the ``span`` batches ending at ``last_batch_id``.

        Returns ``None`` if they have no rows, and the full range if the sidecar file is missing.
        """
        if not files.exists(self.spark, self._note(last_batch_id)):
            return _FULL_ID_RANGE
        return json.loads(files.read_text(self.spark, self._note(last_batch_id)))[
            str(span)
        ]

    def _note(self, batch_id: int) -> str:
        return f"{self._partition(batch_id)}/_ids.json"


def deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, *tables: RecordTable
) -> DataFrame:
    """Return a batch's distinct rows whose ``record_id`` no earlier batch wrote to ``tables``.

    Rows with the same ID must be exact duplicates. Only the few ID ranges covered by the batch are
    read: one for each power-of-two bucket of lag behind the batch's maximum ID.
    """
    record_id = F.col("record_id")
    lag = batch_df.agg(F.max(record_id).cast("double")).scalar() - record_id
    bucketed_df = batch_df.select(
        record_id, F.floor(F.log2(lag + 1)).alias("age")
    ).dropna()
    ranges = (
        bucketed_df.groupBy("age")
        .agg(F.min(record_id), F.max(record_id))
        .drop("age")
        .collect()
    )
    seen_ids_df = reduce(
        DataFrame.union, [table.ids_within(ranges, batch_id) for table in tables]
    )
    return batch_df.distinct().join(seen_ids_df, "record_id", "left_anti")
