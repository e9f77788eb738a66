"""A Parquet table that supports upserts by key."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators.frames import create_literal_df
from rainlane.sources.csv_files import to_struct_type
from rainlane.sources.folders import Folder, child
from rainlane.sources.parquet_files import write_parquet
from rainlane.workspace import materialize

RowFilter = Callable[[DataFrame], DataFrame]

_MANIFEST = "_manifest.json"
_APPLIED = "_applied"
_SIZES = "_sizes"
_PARTITION_COLUMN = "period"


@dataclass(frozen=True)
class _Manifest:
    """The latest commit's version and folder, and the active version folders for each month."""

    version: int = 0
    folder: str = ""
    months: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table partitioned by the month of ``day``. Reads return the latest row for each key.

    Each upsert writes a new version folder, then commits by replacing a small manifest of each month's active
    folders. Upserts are therefore atomic, and they list and read only the affected partitions. Once an affected
    month has ``compact_at`` folders, the upsert compacts them into one. Nothing is deleted; :meth:`superseded`
    lists the folders that can be archived. Concurrent writers are not supported.

    If ``counted_by`` is set, the table also records monthly row counts for each value of that column.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    day: str = "date"
    compact_at: int = 16
    counted_by: str | None = None

    def applied(self) -> list[str]:
        """Return the IDs of all applied changes in commit order."""
        table_dir = Folder(self.spark, self.path)
        folders = {
            self._manifest().folder,
            *map(table_dir.read_text, table_dir.matching(f"{_APPLIED}/change-*")),
        } - {""}
        return [unquote(folder.split("-", 2)[2]) for folder in sorted(folders)]

    def is_applied(self, change_id: str) -> bool:
        """Return whether a change with this ID has been committed."""
        is_latest = self._manifest().folder.partition("-")[2] == _change_label(
            change_id
        )
        return is_latest or Folder(self.spark, self.path).has(
            child(_APPLIED, _change_label(change_id))
        )

    def month(self) -> Column:
        """Return the year and month of the ``day`` column as a string that sorts chronologically."""
        return F.substring_index(F.col(self.day).cast("string"), "-", 2)

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the distinct months in ``df``."""
        return [month for (month,) in df.select(self.month()).distinct().collect()]

    def read(
        self, months: Iterable[str] | None = None, key_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read the latest row per key in ``months`` (default: all). ``key_filter`` filters by key before the shuffle."""
        active_folders = self._manifest().months
        selected = (
            active_folders
            if months is None
            else {month: active_folders.get(month, []) for month in months}
        )
        paths = [
            child(folder, f"{_PARTITION_COLUMN}={month}")
            for month, folders in selected.items()
            for folder in folders
        ]
        versions_df = self._scan(paths, f"{self.schema}, _version int")
        df = key_filter(versions_df) if key_filter else versions_df
        columns = versions_df.columns[:-1]
        if any(len(folders) > 1 for folders in selected.values()):
            latest_values = F.max_by(
                F.struct(*[name for name in columns if name not in self.keys]),
                "_version",
            )
            df = (
                df.groupBy(*self.keys)
                .agg(latest_values.alias("newest"))
                .select(*self.keys, "newest.*")
            )
        return df.select(*columns)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows whose keys appear in ``keys_df``."""
        return self.read(
            self.months_of(keys_df),
            lambda df: df.join(keys_df, list(self.keys), "left_semi"),
        )

    def month_sizes(self) -> DataFrame:
        """Return a lower bound on the row count (``rows``) for each ``counted_by`` value and ``month`` it occurs in."""
        folders = {
            child(_SIZES, folder)
            for active in self._manifest().months.values()
            for folder in active
        }
        counts_df = self._scan(
            sorted(folders), f"{self.counted_by} string, month string, rows bigint"
        )
        return counts_df.groupBy(self.counted_by, "month").agg(
            F.max("rows").alias("rows")
        )

    def upsert(self, change_id: str, df: DataFrame) -> None:
        """Upsert ``df`` unless ``change_id`` is already applied. Rows must have unique keys and a non-null ``day``."""
        if self.is_applied(change_id):
            return
        table_dir = Folder(self.spark, self.path)
        manifest = self._manifest()
        version = manifest.version + 1
        df = df.select(*to_struct_type(self.schema).names)
        compacted_months = []
        version_dir = f"{version:08d}-{_change_label(change_id)}"
        compactable_months = {
            month
            for month, folders in manifest.months.items()
            if len(folders) >= self.compact_at
        }
        if compactable_months or self.counted_by:
            df = materialize(df)
        if compactable_months and (
            compacted_months := compactable_months.intersection(self.months_of(df))
        ):
            df = df.unionByName(
                self.read(compacted_months).join(df, list(self.keys), "left_anti")
            )
        if self.counted_by:
            counts_df = df.groupBy(self.counted_by, self.month().alias("month")).agg(
                F.count("*").alias("rows")
            )
            write_parquet(counts_df, child(self.path, _SIZES, version_dir))
        versioned_df = df.withColumns(
            {"_version": F.lit(version), _PARTITION_COLUMN: self.month()}
        )
        write_parquet(
            versioned_df.hint("rebalance", _PARTITION_COLUMN),
            child(self.path, version_dir),
            _PARTITION_COLUMN,
        )

        months = dict(manifest.months)
        for month in (
            name.rpartition("=")[2]
            for name in table_dir.matching(f"{version_dir}/{_PARTITION_COLUMN}=*")
        ):
            months[month] = (
                [version_dir]
                if month in compacted_months
                else [*months.get(month, []), version_dir]
            )
        if manifest.folder:
            table_dir.write_text(
                child(_APPLIED, manifest.folder.partition("-")[2]), manifest.folder
            )
        table_dir.write_text(
            _MANIFEST, json.dumps(asdict(_Manifest(version, version_dir, months)))
        )

    def merge(
        self,
        change_id: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Combine ``updates_df`` with the existing rows for the same keys using ``merge_fn``, and upsert the result."""
        if not self.is_applied(change_id):
            updates_df = materialize(updates_df)
            self.upsert(change_id, merge_fn(updates_df, self.read_matching(updates_df)))

    def superseded(self) -> list[str]:
        """List the partition folders that the current manifest does not reference."""
        active = {
            f"{name}/{_PARTITION_COLUMN}={month}"
            for month, names in self._manifest().months.items()
            for name in names
        }
        return [
            name
            for name in Folder(self.spark, self.path).matching(
                f"*/{_PARTITION_COLUMN}=*"
            )
            if name not in active
        ]

    def _manifest(self) -> _Manifest:
        table_dir = Folder(self.spark, self.path)
        return (
            _Manifest(**json.loads(table_dir.read_text(_MANIFEST)))
            if table_dir.has(_MANIFEST)
            else _Manifest()
        )

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        paths = [child(self.path, folder) for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )


def _change_label(change_id: str) -> str:
    return f"change-{quote(change_id, safe='')}"
