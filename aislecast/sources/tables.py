"""Published Parquet and CSV tables with atomic overwrites and upserts."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislecast.schemas import WEEK, Schema, quoted
from aislecast.session import setting
from aislecast.sources.filesystem import FileSystem
from aislecast.sources.formats import scan_csv, write_csv
from aislecast.sources.versions import Version, VersionStore

# A table built by upserts stays unpartitioned up to this many rows; a full rewrite is cheaper than many small files.
SMALL_TABLE_ROWS = 100_000

BUCKET = "key_bucket"
UNPARTITIONED = ""

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening one file per week is slow even with few rows, so partitioned writes are spread across all cores.
MIN_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "4k",
)

# Each write task sorts its rows by partition, and in memory they take about 20x their Parquet size.
MAX_PARTITION_BYTES_SETTING = ("spark.sql.files.maxPartitionBytes", "16m")

# A hash table with this many keys takes about 50 MB.
MAX_BROADCAST_KEYS = 500_000

# Each upsert adds a file to the partitions it rewrites, so after this many the next upsert compacts them.
MAX_COPIES = 8


class Table(VersionStore):
    """A Parquet table partitioned on the first ``key`` column: by value if it is the week, otherwise by hash.

    An upsert rewrites only the affected partitions. Each version's metadata records the current directory of every
    partition, so a read is a plain scan of those directories and a filter on the week prunes partitions.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        super().__init__(spark, path)
        self.key = list(key)

    def replace(
        self, rows: DataFrame, *, partitioned: bool = True, **extra_metadata: Any
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count. ``extra_metadata`` is saved with the version.

        If ``partitioned`` is false, rows are written without a shuffle or sort. The first upsert into a
        large table then has to partition the whole table.
        """
        layout = self._new_layout() if partitioned else None
        return self.publish(
            lambda folder: self._store(rows, folder, layout) | extra_metadata
        ).note["rows"]

    def upsert(self, rows: DataFrame, **extra_metadata: Any) -> int:
        """Upsert ``rows``, replacing all existing rows with a matching key, and return the input row count."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        before = self.latest()

        def write(folder: str) -> dict:
            changes_metadata = self._store(rows, folder, None, "changes")
            changes = self._scan(changes_metadata)
            if before is not None:
                metadata = self._merge(
                    before, changes, changes_metadata["rows"], folder
                )
            elif changes_metadata["rows"] > SMALL_TABLE_ROWS:
                metadata = self._store(changes, folder, self._new_layout())
            else:
                metadata = changes_metadata
            return metadata | {"changes": changes_metadata} | extra_metadata

        return self.publish(write).note["changes"]["rows"]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(self.current().note)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, or return an empty DataFrame if nothing has been published."""
        version = self.latest()
        if version is None:
            return rows.limit(0)
        return self._scan(
            version.note, _count_rows_by_partition(rows, version.note["layout"])
        )

    def last_written(self) -> DataFrame:
        """Return the input rows of the latest write."""
        metadata = self.current().note
        return self._scan(metadata.get("changes", metadata))

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return self._folders(self.current().note)

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions that the current version no longer references."""
        _, *history = (version.note for version in self.newest_first())
        entries = [
            *history,
            *(metadata["changes"] for metadata in history if "changes" in metadata),
        ]
        return sorted(
            {folder for metadata in entries for folder in self._folders(metadata)}
            - set(self.folders())
        )

    def _new_layout(self) -> list[str] | None:
        """Return the partition column's name and SQL expression. Hash partitioning uses one bucket per cluster core."""
        if not self.key:
            return None
        if self.key[0] == WEEK:
            return [WEEK, WEEK]
        return [
            BUCKET,
            f"pmod(xxhash64(string({quoted(self.key[0])})), {self.spark.sparkContext.defaultParallelism})",
        ]

    def _merge(
        self, before: Version, changes: DataFrame, change_count: int, folder: str
    ) -> dict:
        layout = before.note["layout"]
        partition_dirs = before.note["folders"]
        affected = _count_rows_by_partition(changes, layout)
        copy_count = before.note.get("copies", 0) + 1
        current_dirs = {
            name: path for name, path in partition_dirs.items() if name not in affected
        }
        if layout is None or not affected or copy_count > MAX_COPIES:
            if layout is None and before.note["rows"] + change_count > SMALL_TABLE_ROWS:
                layout = self._new_layout()
            metadata = self._store(
                self._amended(self._scan(before.note, affected), changes),
                folder,
                layout,
            )
            return metadata | {"folders": current_dirs | metadata["folders"]}
        row_count = 0
        for batch_index, (partitions, can_broadcast) in enumerate(
            _batch_partitions(affected)
        ):
            batch_df = changes.filter(_partition_name(layout).isin(partitions))
            merged_df = self._amended(
                self._scan(before.note, partitions),
                batch_df,
                layout if can_broadcast else None,
            )
            metadata = self._store(
                merged_df,
                folder,
                layout,
                f"rows-{batch_index}",
                rebalance=not can_broadcast,
            )
            row_count = row_count + metadata["rows"]
            current_dirs = current_dirs | metadata["folders"]
        return metadata | {
            "rows": row_count,
            "folders": current_dirs,
            "copies": copy_count,
        }

    def _amended(
        self, target_df: DataFrame, changes: DataFrame, layout: list[str] | None = None
    ) -> DataFrame:
        """Merge the changes into the target by key. With a ``layout``, broadcast keys to avoid shuffling the target."""
        keys = changes.select(*self.key)
        keys = F.broadcast(keys) if layout else keys.distinct().hint("rebalance")
        unchanged_df = target_df.join(
            keys,
            [target_df[name].eqNullSafe(keys[name]) for name in self.key],
            "left_anti",
        )
        if layout:
            changes = changes.repartition(F.expr(layout[1]))
        return unchanged_df.unionByName(changes, allowMissingColumns=True)

    def _store(
        self,
        rows: DataFrame,
        folder: str,
        layout: list[str] | None,
        label: str = "rows",
        rebalance: bool = True,
    ) -> dict:
        """Write rows under a version directory and return the metadata that ``_scan`` needs to read them."""
        path = f"{folder}/{label}"
        rel_path = path.removeprefix(f"{self.path}/")
        if layout is None:
            row_count = _write_counted(rows, lambda df: df.write.parquet(path))
            dirs = {UNPARTITIONED: rel_path}
        else:
            column, partition_expr = layout
            output_df = rows.withColumn(column, F.expr(partition_expr))
            if rebalance:
                # Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
                output_df = output_df.hint("rebalance", column)
            with setting(rows.sparkSession, *MIN_PARTITION_SIZE_SETTING), setting(
                rows.sparkSession, *MAX_PARTITION_BYTES_SETTING
            ):
                row_count = _write_counted(
                    output_df, lambda df: df.write.partitionBy(column).parquet(path)
                )
            dirs = {
                name: f"{rel_path}/{name}"
                for name in self._files.names_in(path)
                if name.startswith(f"{column}=")
            }
        return {
            "rows": row_count,
            "schema": rows.schema.jsonValue(),
            "layout": layout,
            "folders": dirs,
        }

    def _folders(
        self, metadata: dict, partitions: Collection[str] | None = None
    ) -> list[str]:
        selected = (
            metadata["folders"].keys()
            if partitions is None
            else metadata["folders"].keys() & partitions
        )
        return [f"{self.path}/{metadata['folders'][name]}" for name in sorted(selected)]

    def _scan(
        self, metadata: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        # These options enable partition discovery across directories that belong to different versions.
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*self._folders(metadata, partitions)).selectExpr(
            *map(quoted, schema.names)
        )


class CsvTable(VersionStore):
    """A CSV table with a header and a declared schema. Its files are in ``current().path``."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, rows: DataFrame, **extra_metadata: Any) -> int:
        """Overwrite the table with ``rows`` and return the row count. ``extra_metadata`` is saved with the version."""

        def write(folder: str) -> dict:
            row_count = _write_counted(
                rows.select(*self.schema), lambda df: write_csv(df, folder)
            )
            return {"rows": row_count, "csv_schema": dict(self.schema)} | extra_metadata

        return self.publish(write).note["rows"]

    def read(self) -> DataFrame:
        """Read the current version."""
        return scan_csv(self.spark, self.current().path, self.schema)


class Export:
    """An export for external tools at a fixed ``path``: CSV if a schema is given, otherwise Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: str,
        csv_schema: Schema | None = None,
    ):
        self.spark = spark
        self.path = path
        self.archive = archive
        self.csv_schema = csv_schema

    def replace(self, rows: DataFrame) -> int:
        """Stage the rows, archive the previous export, move the new one into place and return the row count."""
        run_dir = f"{self.archive}/{uuid.uuid4().hex}"
        fs = FileSystem(self.spark, self.path)
        if self.csv_schema:
            row_count = _write_counted(
                rows.select(*self.csv_schema),
                lambda df: write_csv(df, f"{run_dir}/draft"),
            )
        else:
            row_count = _write_counted(
                rows, lambda df: df.write.parquet(f"{run_dir}/draft")
            )
        if fs.exists(self.path):
            fs.move(self.path, f"{run_dir}/replaced")
        fs.move(f"{run_dir}/draft", self.path)
        return row_count

    def read(self) -> DataFrame:
        if self.csv_schema:
            return scan_csv(self.spark, self.path, self.csv_schema)
        return self.spark.read.parquet(self.path)


def _count_rows_by_partition(
    rows: DataFrame, layout: list[str] | None
) -> dict[str, int | None]:
    """Count rows per table partition. The collected result is bounded by the number of weeks or buckets."""
    if layout is None:
        return {UNPARTITIONED: None}
    return dict(rows.groupBy(_partition_name(layout)).count().collect())


def _partition_name(layout: list[str]) -> Column:
    column, partition_expr = layout
    return F.concat(
        F.lit(f"{column}="),
        F.coalesce(F.expr(partition_expr).cast("string"), F.lit(NULL_PARTITION)),
    )


def _batch_partitions(changes: dict[str, int]) -> Iterator[tuple[list[str], bool]]:
    """Yield batches of partitions, each with a flag for whether it has few enough changed keys to broadcast."""
    batch = []
    large_partitions = []
    batch_row_count = 0
    for name, row_count in sorted(changes.items()):
        if row_count > MAX_BROADCAST_KEYS:
            large_partitions.append(name)
            continue
        if batch_row_count + row_count > MAX_BROADCAST_KEYS:
            yield batch, True
            batch, batch_row_count = [], 0
        batch.append(name)
        batch_row_count += row_count
    if batch:
        yield batch, True
    if large_partitions:
        yield large_partitions, False


def _write_counted(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write the rows and return the row count, using an Observation to avoid a second pass."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]
