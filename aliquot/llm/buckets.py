"""Bucketed shuffle of packed records, for jobs that emit several records per word of a corpus.

Spark's per-row overhead far exceeds the cost of a small record. Each task therefore packs the
records for a bucket into one binary value, and Spark shuffles each bucket to a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aliquot.llm.arrays import sizes_to_offsets, to_utf8_buffer

# Approximate number of records a task holds in memory at once.
BUCKET_SIZE = 2**20

PACKED_SCHEMA = "bucket int, side int, records binary"


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return the bucket count for ``n_records``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_records / BUCKET_SIZE / cores), 1)


class RecordType:
    """A fixed-width record layout. Within a bucket, records are sorted by ascending ``side``."""

    def __init__(self, side: int, **fields: type):
        self.side = side
        self.layout = np.dtype(list(fields.items()))

    def of(self, *columns) -> np.ndarray:
        """Build records from one array per field. Any field but the first may be a scalar."""
        records = np.empty(len(columns[0]), self.layout)
        for name, column in zip(self.layout.names, columns, strict=True):
            records[name] = column
        return records

    def concat(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate zero or more arrays of this record type."""
        data = [chunk.view(np.uint8) for chunk in chunks]
        return np.concatenate([np.empty(0, np.uint8), *data]).view(self.layout)

    def gathered(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Coalesce small arrays into batches of about ``BUCKET_SIZE`` records."""
        buffered, count = [], 0
        for chunk in chunks:
            buffered.append(chunk)
            count += len(chunk)
            if count >= BUCKET_SIZE:
                batch = self.concat(buffered)
                buffered = []
                count = 0
                yield batch
        if count:
            yield self.concat(buffered)

    def pack(self, records: np.ndarray, n_buckets: int, by: np.ndarray | None = None):
        """Pack records into a batch of ``PACKED_SCHEMA`` rows, one per non-empty bucket.

        Records are bucketed on the 64-bit hashes in ``by``, which defaults to the first field.
        """
        hashes = (records[self.layout.names[0]] if by is None else by).view(np.uint64)
        bucket_ids = ((hashes >> 32) * n_buckets >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        sizes = np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(sizes).astype(np.int32)
        data = records.take(np.argsort(bucket_ids, kind="stable")).view(np.uint8)
        offsets = sizes_to_offsets(sizes[nonempty_buckets] * records.itemsize)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        values = pa.Array.from_buffers(
            pa.large_binary(), len(nonempty_buckets), buffers
        ).cast(pa.binary())
        columns = [nonempty_buckets, np.full_like(nonempty_buckets, self.side), values]
        return pa.record_batch(columns, ["bucket", "side", "records"])

    def pack_rows(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Pack a DataFrame with one column per field into ``PACKED_SCHEMA`` rows."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in self.gathered(self.of(*batch.columns) for batch in batches):
                yield self.pack(records, n_buckets)

        return df.select(*self.layout.names).mapInArrow(pack_partition, PACKED_SCHEMA)

    def broadcast(self, df: DataFrame):
        """Collect a size-bounded DataFrame with one column per field and broadcast its records."""
        records = self.of(*df.select(*self.layout.names).toArrow().columns)
        return df.sparkSession.sparkContext.broadcast(records)


class Bucket:
    """A single-pass reader for one bucket's records. Sides must be read in ascending order."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._runs = (
            (side, to_utf8_buffer(batch["records"].slice(start, count))[0])
            for batch in batches
            for side, start, count in zip(
                *np.unique(
                    batch["side"].to_numpy(), return_index=True, return_counts=True
                )
            )
        )
        self._side, self._data = next(self._runs, (None, None))

    def _parts(self, kind: RecordType) -> Iterator[np.ndarray]:
        while self._side == kind.side:
            yield self._data.view(kind.layout)
            self._side, self._data = next(self._runs, (None, None))

    def whole(self, kind: RecordType) -> np.ndarray:
        """Read the next side into a single array."""
        return kind.concat(self._parts(kind))

    def stream(self, kind: RecordType) -> Iterator[np.ndarray]:
        """Stream the next side in batches, so it does not have to fit in memory."""
        return kind.gathered(self._parts(kind))


def map_buckets(
    packed: DataFrame,
    n_buckets: int,
    handle: Callable[[Bucket], Iterator[pa.RecordBatch]],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Repartition ``PACKED_SCHEMA`` rows by bucket and apply ``handle`` to each bucket."""
    partitioned = packed.repartitionById(n_buckets, "bucket").sortWithinPartitions(
        "side"
    )
    return partitioned.mapInArrow(lambda batches: handle(Bucket(batches)), schema)
