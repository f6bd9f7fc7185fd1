"""Crash-safe Parquet tables that are written one batch at a time.

Each batch is written to a new folder, ``batch=<id>/part=<first id>-<attempt>``, and is committed
once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten, so a failed write leaves the
table unchanged, a replayed batch is detected and skipped, and a replay can still read the snapshot
from before its batch.

A table supports one writer at a time. The writer deletes its own parts a few batches after they
are superseded. Leftovers from earlier runs are not deleted, only reported by ``unused_folders``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from aliquot.functions.text import quote_identifier
from aliquot.operators.joins import skew_join
from aliquot.operators.latest import latest_per_key
from aliquot.sources.folders import (
    exists,
    qualify_path,
    is_file,
    list_names,
    remove_folder,
    get_folder_size,
)
from aliquot.workspace import SUCCESS_MARKER_OPTIONS

SMALL_PART_BYTES = 16 * 2**20
FULL_PART_BYTES = 8 * 2**30
PARTS_PER_TIER = 8

# Retain superseded parts for this many more batches, for replays and in-flight readers.
GRACE_BATCHES = 2

# Lookups with up to this many keys also push them down to the scan so it can skip row groups.
MAX_PUSHDOWN_KEYS = 1_000


class _Part(NamedTuple):
    """A committed folder containing batches ``first`` through ``last``."""

    first: int
    last: int
    path: str

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


class _BatchedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._superseded_at: dict[_Part, int | None] = {}
        self._own_folders: set[str] = set()

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        latest_part = next(self._parts(), None)
        return latest_part.last + 1 if latest_part else 0

    def scan(self, before: int | None = None) -> DataFrame:
        """Read the rows as stored, optionally only from batches earlier than ``before``."""
        return self._load(list(self._parts(before)))

    def scan_sql(self) -> str:
        """Build a SQL query equivalent to ``scan`` that can run in any session."""
        column_types = [
            (quote_identifier(field.name), field.dataType.simpleString())
            for field in self.schema
        ]
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in column_types
        )
        selects = [f"SELECT {null_columns} WHERE false"]
        columns = ", ".join(name for name, _ in column_types)
        for part in self._parts():
            if list_names(self.spark, part.path) != ["_SUCCESS"]:
                source = quote_identifier(qualify_path(self.spark, part.path))
                selects.append(f"SELECT {columns} FROM parquet.{source}")
        return " UNION ALL ".join(selects)

    def unused_folders(self) -> list[str]:
        """List folders to clean up: failed attempts and superseded parts that no replay needs."""
        latest_batch_id = self.next_batch_id() - 1
        required_paths = {
            part.path for part in (*self._parts(), *self._parts(before=latest_batch_id))
        }
        batch_ids = [
            batch_id for batch_id in self._batch_ids() if batch_id <= latest_batch_id
        ]
        attempt_paths = (
            path for batch_id in batch_ids for path in self._attempts(batch_id)
        )
        return [path for path in attempt_paths if path not in required_paths]

    def _batch_ids(self) -> list[int]:
        names = list_names(self.spark, self.path)
        return sorted(
            int(name[len("batch=") :]) for name in names if name.startswith("batch=")
        )

    def _attempts(self, batch_id: int) -> list[str]:
        folder = f"{self.path}/batch={batch_id}"
        names = sorted(list_names(self.spark, folder))
        return [f"{folder}/{name}" for name in names if name.startswith("part=")]

    def _complete_parts(self, batch_id: int) -> list[_Part]:
        """Return the committed parts ending at ``batch_id``, widest batch range first."""
        committed_paths = (
            p for p in self._attempts(batch_id) if is_file(self.spark, f"{p}/_SUCCESS")
        )
        return sorted(
            _Part(int(p.rpartition("part=")[2].split("-")[0]), batch_id, p)
            for p in committed_paths
        )

    def _part(self, batch_id: int) -> _Part | None:
        return next(iter(self._complete_parts(batch_id)), None)

    def _newest_part(self, before: int | None) -> _Part | None:
        """Return the latest committed part, optionally earlier than batch ``before``.

        Batch IDs are usually consecutive, so try the previous ID before listing the table.
        """
        if before is not None and (part := self._part(before - 1)):
            return part
        earlier_ids = [
            batch_id
            for batch_id in self._batch_ids()
            if before is None or batch_id < before
        ]
        return next(filter(None, map(self._part, reversed(earlier_ids))), None)

    def _parts(self, before: int | None = None) -> Iterator[_Part]:
        """Yield the parts that make up the table, newest first."""
        while before != 0 and (part := self._newest_part(before)):
            yield part
            before = part.first

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not parts:
            # limit(0) marks the relation as empty, which lets the optimizer eliminate joins.
            return reader.parquet().limit(0)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(part.path for part in parts)).select(*self.schema.names)

    def _is_replay(self, batch_id: int) -> bool:
        latest_batch_id = self.next_batch_id() - 1
        if latest_batch_id > batch_id:
            raise ValueError(
                f"{self.path} is ahead of batch {batch_id}: was a checkpoint reset?"
            )
        return latest_batch_id == batch_id

    def _store(self, df: DataFrame, path: str) -> None:
        writer = df.select(*self.schema.names).write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(path, partitionBy=list(self.partition_by))

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        folder = f"{self.path}/batch={last_batch_id}"
        if not exists(self.spark, folder):
            self._own_folders.add(folder)
        part = _Part(
            first_batch_id,
            last_batch_id,
            f"{folder}/part={first_batch_id}-{uuid.uuid4().hex}",
        )
        self._store(df, part.path)
        for owned_part, superseded_at in list(self._superseded_at.items()):
            if superseded_at is None and owned_part.first >= first_batch_id:
                self._superseded_at[owned_part] = last_batch_id
            elif (
                superseded_at is not None
                and last_batch_id - superseded_at >= GRACE_BATCHES
            ):
                self._remove_own(owned_part)
        self._superseded_at[part] = None

    def _remove_own(self, part: _Part) -> None:
        remove_folder(self.spark, part.path)
        del self._superseded_at[part]
        folder = posixpath.dirname(part.path)
        if folder in self._own_folders and not list_names(self.spark, folder):
            remove_folder(self.spark, folder)
            self._own_folders.remove(folder)


class AppendTable(_BatchedTable):
    """An append-only table that stores each batch exactly once.

    Tiered compaction combines parts that span a similar number of batches, up to a size limit.
    Aside from full-size parts, a reader therefore opens a logarithmic number of parts.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        if self._is_replay(batch_id):
            return
        while parts := self._parts_to_pack(batch_id):
            self._write(self._load(parts), parts[-1].first, parts[0].last)
        self._write(df, batch_id, batch_id)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.scan()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the latest batch or one that hasn't been compacted yet. Others return no rows."""
        single_batch_parts = [
            part for part in self._complete_parts(batch_id) if part.first == batch_id
        ]
        return self._load(single_batch_parts[:1])

    def _parts_to_pack(self, batch_id: int) -> list[_Part]:
        parts = []
        for part in islice(self._parts(before=batch_id), PARTS_PER_TIER):
            parts.append(part)
            if part.batches >= PARTS_PER_TIER * parts[0].batches:
                return []
        sizes = (get_folder_size(self.spark, part.path) for part in parts)
        return (
            parts
            if len(parts) == PARTS_PER_TIER and sum(sizes) <= FULL_PART_BYTES
            else []
        )


class MergedTable(_BatchedTable):
    """A table that combines batches with ``merge``, for example to keep the latest row per key.

    ``merge`` must give the same result whether applied all at once or incrementally. Rewriting a
    large table for every small batch would dominate the cost, so a batch is compacted only with
    parts that are small or no larger than all newer parts combined. Part sizes therefore double
    with age, which keeps both write and read amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge

    @classmethod
    def latest(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> MergedTable:
        """Create a table that keeps the entire row with the highest ``order`` for each key."""
        return cls(spark, path, schema, partial(latest_per_key, keys=keys, order=order))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, unless an earlier attempt already committed it."""
        if self._is_replay(batch_id):
            return
        parts_to_compact = self._parts_to_absorb(batch_id)
        merged_df = self.merge(
            df.select(*self.schema.names).unionByName(self._load(parts_to_compact))
        )
        self._write(
            merged_df,
            parts_to_compact[-1].first if parts_to_compact else batch_id,
            batch_id,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged rows, optionally only from batches earlier than ``before``."""
        parts = list(self._parts(before))
        return self._merged(self._load(parts), parts)

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the merged rows whose key columns match one of the distinct rows of ``lookup_df``.

        Rows are filtered before merging, so a small lookup shuffles only a fraction of the table.
        """
        parts = list(self._parts(before))
        return self._merged(self._matching(parts, lookup_df), parts)

    def search(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Look up rows by columns that, unlike the table's ``keys``, a later batch may update."""
        parts = list(self._parts())
        candidates_df = self._matching(parts, lookup_df)
        if len(parts) <= 1:
            return candidates_df
        current_df = self.lookup(candidates_df.select(*keys).distinct())
        return skew_join(
            current_df, lookup_df, lookup_df.columns, "left_semi", match_nulls=True
        )

    def _matching(self, parts: Sequence[_Part], lookup_df: DataFrame) -> DataFrame:
        df = self._load(parts)
        is_large = (
            bool(parts)
            and get_folder_size(self.spark, parts[-1].path) > SMALL_PART_BYTES
        )
        if (
            is_large
            and len(keys := lookup_df.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS
        ):
            for column, values in zip(
                map(col, lookup_df.columns), map(set, zip(*keys))
            ):
                matches_null = column.isNull() & lit(None in values)
                df = df.where(column.isin(list(values - {None})) | matches_null)
        return skew_join(
            df, lookup_df, lookup_df.columns, "left_semi", match_nulls=True
        )

    def _merged(self, df: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        return self.merge(df) if len(parts) > 1 else df

    def _parts_to_absorb(self, batch_id: int) -> list[_Part]:
        parts = list(self._parts(before=batch_id))
        num_to_compact = newer_bytes = 0
        for count, part in enumerate(parts, start=1):
            size = get_folder_size(self.spark, part.path)
            if size <= max(newer_bytes, SMALL_PART_BYTES):
                num_to_compact = count
            newer_bytes += size
        return parts[:num_to_compact]
