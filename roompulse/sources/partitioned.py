"""Plain Parquet tables with safe partition overwrites, for clusters without a table format that supports MERGE.

New partitions are staged in a work directory and committed by rename. A failure during staging leaves the
table unchanged, and an interrupted commit is completed when the table is next opened. Replaced files are
deleted only if this instance wrote them. Older files are moved to ``superseded`` in the work directory, where
they are hidden from readers and the table owner can clean them up. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.types import StructType

from roompulse.sources.folders import Folder

_READY = "_READY"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


class PartitionedTable:
    """A table partitioned by the ``partition_by`` columns of its schema. The first one identifies a partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *partition_by: str,
        work: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Folder(spark, path)
        self._work = Folder(spark, work or f"{path}/_work")
        self._own_files: set[str] = set()
        for attempt_id in (self._work / "pending").names():
            staging_dir = self._work / "pending" / attempt_id
            if (staging_dir / _READY).exists():
                staging_dir.move_to(self._swap_in(staging_dir) / "pending")

    def partitions(self) -> dict[str, Folder]:
        """Map each partition value, as a string, to its directory."""
        prefix = f"{self.partition_by[0]}="
        return {
            name.removeprefix(prefix): self._root / name
            for name in self._root.names()
            if name.startswith(prefix)
        }

    def read(self, partition_values: Collection[object] | None = None) -> DataFrame:
        """Read the table's current files, optionally restricted to the given partitions."""
        partition_dirs = self.partitions()
        paths = [
            partition_dirs[value].path
            for value in (
                partition_dirs
                if partition_values is None
                else partition_dirs.keys() & map(str, partition_values)
            )
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self._root.path)
            .parquet(*paths)
        )
        return df.select(self.schema.names)

    def touched_by(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return [
            value
            for (value,) in df.select(col(self.partition_by[0]).cast("string"))
            .distinct()
            .collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing them to avoid small files."""
        staging_dir = self._work / "pending" / uuid.uuid4().hex
        df.hint("rebalance", self.partition_by[0]).write.parquet(
            staging_dir.path, partitionBy=self.partition_by
        )
        for relative_path in staging_dir.files():
            (self._root / relative_path.rpartition("/")[0]).create()
            (staging_dir / relative_path).move_to(self._root / relative_path)
            self._own_files.add(relative_path)
        staging_dir.delete()

    def append_new(self, df: DataFrame) -> None:
        """Append rows that are not already in the table. Only the affected partitions are read."""
        row_struct = struct(*self.schema.names).alias("row")
        existing_df = self.read(self.touched_by(df) if self.partitions() else [])
        self.append(
            df.select(row_struct)
            .join(existing_df.select(row_struct), "row", "left_anti")
            .select("row.*")
        )

    def replace(
        self,
        df: DataFrame,
        also: Collection[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any listed in ``also`` that receive no rows.

        ``df`` may read from this table. ``check`` validates the staged data and can abort the commit by raising.
        """
        staging_dir = self._work / "pending" / uuid.uuid4().hex
        try:
            df.write.parquet(staging_dir.path, partitionBy=self.partition_by)
            if check:
                check(self.spark.read.schema(self.schema).parquet(staging_dir.path))
        except Exception:
            staging_dir.delete()
            raise
        for value in also:
            (staging_dir / f"{self.partition_by[0]}={value}").create()
        written_files = staging_dir.files()
        staging_dir.touch(_READY)
        superseded_dir = self._swap_in(staging_dir)
        staging_dir.delete()
        replaced_files = set(superseded_dir.files())
        if replaced_files <= self._own_files:
            superseded_dir.delete()
        self._own_files = self._own_files - replaced_files | set(written_files)

    def _swap_in(self, staging_dir: Folder) -> Folder:
        """Commit staged partitions to the table and return the directory containing the replaced partitions."""
        superseded_dir = self._work / "superseded" / uuid.uuid4().hex
        existing_names = set(self._root.names())
        superseded_dir.create()
        self._root.create()
        for name in staging_dir.names():
            if name.startswith(f"{self.partition_by[0]}="):
                if name in existing_names:
                    (self._root / name).move_to(superseded_dir / name)
                (staging_dir / name).move_to(self._root / name)
        return superseded_dir


class BucketedTable:
    """A table with one row per key, hash-partitioned by key. An upsert rewrites only the affected buckets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        n_buckets: int,
    ):
        self._table = PartitionedTable(spark, path, f"{schema}, bucket int", "bucket")
        self._key, self._n_buckets = list(key), n_buckets

    def exists(self) -> bool:
        """Return whether any rows have been written."""
        return bool(self._table.partitions())

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def upsert(
        self, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Upsert rows by key. If given, ``deduplicate`` selects which of the existing and incoming rows to keep."""
        df = df.withColumn("bucket", pmod(F.hash(*self._key), lit(self._n_buckets)))
        existing_df = self._table.read(
            self._table.touched_by(df) if self.exists() else []
        )
        merged_df = (
            deduplicate(existing_df.unionByName(df))
            if deduplicate
            else existing_df.join(df, self._key, "anti").unionByName(df)
        )
        self._table.replace(merged_df.hint("rebalance", "bucket"))
