"""A table stored as a list of immutable Parquet directories, each written once by Spark."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from votemart.operators.frames import union_all
from votemart.sources.folders import Folder


@dataclass(frozen=True)
class Layout:
    """Partition columns with their SQL expressions (the first must be an integer) and the sort order within files."""

    partition_by: dict[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct values of the first partition expression in ``df``."""
        partition_expr = F.expr(next(iter(self.partition_by.values())))
        return [value for (value,) in df.select(partition_expr).distinct().collect()]


@dataclass(frozen=True)
class ParquetTable:
    """Table metadata. ``folders`` are relative to the mart root; a partitioned table lists its top-level partitions."""

    folders: Sequence[str]
    schema: str
    layout: Layout
    rows_written: int

    @classmethod
    def from_dict(cls, fields: dict) -> ParquetTable:
        return cls(**{**fields, "layout": Layout(**fields["layout"])})

    @classmethod
    def write(
        cls,
        df: DataFrame,
        root: str,
        name: str,
        layout: Layout,
        clustered: bool = False,
    ) -> ParquetTable:
        """Write ``df`` to a new directory of the table ``name``.

        Rows are first shuffled by partition, unless ``clustered`` indicates that each task holds only a few partitions.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        partition_cols = list(layout.partition_by)
        observation = Observation()
        output_df = df.withColumns(
            {column: F.expr(expr) for column, expr in layout.partition_by.items()}
        )
        if partition_cols and not clustered:
            output_df = output_df.hint("rebalance", *partition_cols)
        output_df = output_df.observe(observation, count("*").alias("rows"))
        if layout.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if layout.sort_by:
            # Parquet v2 delta-encodes integers, which compresses sorted data well.
            writer = writer.option("parquet.writer.version", "v2")
        writer.option("compression", "zstd").partitionBy(*partition_cols).parquet(
            f"{root}/{folder}"
        )
        folders = [folder] if observation.get["rows"] else []
        if partition_cols:
            entries = Folder(df.sparkSession, f"{root}/{folder}").names()
            folders = [
                f"{folder}/{entry}"
                for entry in entries
                if entry.startswith(f"{partition_cols[0]}=")
            ]
        return cls(folders, df.schema.json(), layout, observation.get["rows"])

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read all of the table's directories, omitting partition columns that are not in the original schema."""
        schema = StructType.fromJson(json.loads(self.schema))
        paths = sorted(f"{root}/{folder}" for folder in self.folders)
        if not paths or set(self.layout.partition_by).isdisjoint(schema.names):
            return spark.read.schema(schema).parquet(*paths)
        scans = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            for base_path, partition_paths in groupby(paths, posixpath.dirname)
        )
        return union_all(scans).select(*schema.names)

    def only(self, values: Collection[int]) -> ParquetTable:
        """Return a copy pruned to the given values of the first partition column."""
        selected = set(map(str, values))
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if folder.rpartition("=")[2] in selected
            ],
        )

    def without(self, values: Collection[int]) -> ParquetTable:
        """Return a copy that excludes the given values of the first partition column."""
        return replace(
            self, folders=sorted({*self.folders} - {*self.only(values).folders})
        )

    def plus(self, other: ParquetTable) -> ParquetTable:
        """Return a copy with the directories of ``other`` appended and ``rows_written`` taken from ``other``."""
        return replace(
            self,
            folders=[*self.folders, *other.folders],
            rows_written=other.rows_written,
        )
