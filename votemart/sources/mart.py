"""Mart storage: a directory of plain Parquet tables that are published together atomically.

Jobs write to new directories and commit by adding a numbered manifest to ``_releases`` that lists the directories of
every table. Readers use the latest manifest, so they never see partial output from a failed job, and a restart needs
no cleanup. A mart supports one writer at a time; a concurrent writer fails when its release number already exists.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection
from concurrent.futures import Future, wait
from copy import copy
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from votemart.session import submit_in_background, new_temp_path
from votemart.sources.folders import Folder
from votemart.sources.parquet import Layout, ParquetTable
from votemart.sources.tables import read_table

Transform = Callable[[DataFrame], DataFrame]


class Tables:
    """A consistent snapshot of a mart. Tables not stored in the mart are read from the input directory."""

    def __init__(self, spark: SparkSession, input_dir: str, mart_dir: str) -> None:
        self.spark = spark
        self.input_dir = input_dir.rstrip("/")
        self.folder = mart_dir
        self.counters: dict[str, int] = {}
        self._tables: dict[str, ParquetTable | Future[ParquetTable]] = {}

    def names(self) -> list[str]:
        """Return the sorted names of the tables stored in the mart."""
        return sorted(self._tables)

    def holds(self, name: str) -> bool:
        """Return whether the mart stores its own version of a table."""
        return name in self._tables

    def read(self, name: str, pruning_df: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is partitioned, ``pruning_df`` limits the scan to the partitions its rows belong to."""
        if not self.holds(name):
            return read_table(self.spark, self.input_dir, name)
        table = self._table(name)
        if pruning_df is not None and table.layout.partition_by:
            table = table.only(table.layout.partitions_of(pruning_df))
        return table.read(self.spark, self.folder)

    def rows_written(self, name: str) -> int:
        """Return the number of rows written to a mart table by its latest write, append or update."""
        return self._table(name).rows_written

    def _table(self, name: str) -> ParquetTable:
        table = self._tables[name]
        return table.result() if isinstance(table, Future) else table


class Mart(Tables):
    """The latest release in ``mart_dir`` as of opening or the last refresh, plus any published through this instance.

    If ``mart_dir`` is omitted, a new mart is created under the checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, mart_dir: str | None = None
    ) -> None:
        super().__init__(
            spark,
            input_dir,
            mart_dir.rstrip("/") if mart_dir else new_temp_path(spark, "mart"),
        )
        self._releases = Folder(spark, f"{self.folder}/_releases")
        self.release_no = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest release if another job has published a newer one."""
        latest_release_no = self._last_release_no()
        if latest_release_no > self.release_no:
            manifest = json.loads(
                self._releases.read_text(_release_file(latest_release_no))
            )
            self._tables = {
                name: ParquetTable.from_dict(fields)
                for name, fields in manifest["tables"].items()
            }
            self.release_no, self.counters = latest_release_no, manifest["counters"]

    def release(self) -> Release:
        """Begin the next release. Use it as a context manager, which publishes on exit unless an error is raised."""
        return Release(self)

    def _last_release_no(self) -> int:
        """Return the latest release number, or 0 if there are no releases.

        Release numbers are contiguous, so a binary search avoids listing the many manifests a streaming job writes.
        """

        def is_unused(release_no: int) -> bool:
            return not self._releases.contains(_release_file(release_no))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _publish(
        self, release_no: int, tables: dict[str, ParquetTable], counters: dict[str, int]
    ) -> None:
        manifest = {
            "counters": counters,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self._releases.create_text(
            _release_file(release_no), json.dumps(manifest, indent=1)
        )
        self.release_no, self._tables, self.counters = (
            release_no,
            dict(tables),
            dict(counters),
        )


class Release(Tables):
    """A set of changes to a mart that is published atomically.

    Writes to different tables run concurrently. Reading a table blocks on its pending write and returns the new rows,
    while DataFrames read earlier, or from ``before``, still return the old rows. Data that is already ``clustered`` by
    partition is written directly from its current tasks, without another shuffle.
    """

    def __init__(self, mart: Mart) -> None:
        super().__init__(mart.spark, mart.input_dir, mart.folder)
        self._mart = mart
        self._number = mart.release_no + 1
        self._tables = dict(mart._tables)
        self.counters = dict(mart.counters)
        self._writes: list[Future[ParquetTable]] = []
        self.before: Tables = copy(mart)

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        wait(self._writes)
        if exc_type is None and self._writes:
            self._mart._publish(
                self._number,
                {name: self._table(name) for name in self.names()},
                self.counters,
            )

    def next_step(self) -> None:
        """Snapshot the current state into ``before`` as the starting point for the next step of this release."""
        self.before = Tables(self.spark, self.input_dir, self.folder)
        self.before._tables, self.before.counters = dict(self._tables), dict(
            self.counters
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite an entire table, keeping its current layout unless ``layout`` is given."""
        layout = layout or (self._table(name).layout if self.holds(name) else Layout())
        self._start(
            name, lambda: ParquetTable.write(df, self.folder, name, layout, clustered)
        )

    def append(
        self, name: str, df: DataFrame, initial: DataFrame | None = None
    ) -> None:
        """Append ``df`` to a table. A table not yet in the mart is created, seeded with ``initial`` if given."""
        if not self.holds(name):
            self.write(name, df if initial is None else initial.unionByName(df))
            return
        table = self._table(name)
        self._start(
            name,
            lambda: table.plus(ParquetTable.write(df, self.folder, name, table.layout)),
        )

    def update(
        self,
        name: str,
        pruning_df: DataFrame,
        transform: Transform,
        clustered: bool = False,
    ) -> None:
        """Apply ``transform`` to the partitions that the rows of ``pruning_df`` belong to, and overwrite them.

        Other partitions keep their files. An unpartitioned table is rewritten in full.
        """
        if not (self.holds(name) and self._table(name).layout.partition_by):
            self.write(name, transform(self.read(name)))
            return
        table = self._table(name)

        def rewrite_partitions() -> ParquetTable:
            partitions = table.layout.partitions_of(pruning_df)
            df = transform(table.only(partitions).read(self.spark, self.folder))
            return table.without(partitions).plus(
                ParquetTable.write(df, self.folder, name, table.layout, clustered)
            )

        self._start(name, rewrite_partitions)

    def replace_partitions(
        self,
        name: str,
        partitions: Collection[int],
        df: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Overwrite ``partitions``, given as values of the first partition column, with ``df``."""
        table = self._table(name).without(partitions)
        self._start(
            name,
            lambda: table.plus(
                ParquetTable.write(df, self.folder, name, table.layout, clustered)
            ),
        )

    def forget(self, name: str) -> None:
        """Drop a table from this release if it exists. Its files are retained for readers of earlier releases."""
        self._tables.pop(name, None)

    def _start(self, name: str, write_fn: Callable[[], ParquetTable]) -> None:
        self._tables[name] = write_future = submit_in_background(self.spark, write_fn)
        self._writes.append(write_future)


def _release_file(release_no: int) -> str:
    return f"{release_no:010d}.json"
