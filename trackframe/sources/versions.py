"""Atomic multi-table publishing, so that an interrupted job leaves its last result usable.

Every write goes to a new folder under the target. A job's output becomes visible when its last step
commits a small manifest that lists the folders of each table::

    target/_versions/2.json
    target/songs/2-9f6c0e7a41b3/part-....parquet

Nothing is overwritten or deleted, so readers of an earlier version are unaffected.

A table that has been upserted into has a *key*. Its first folder is the base and the others are deltas,
each with one row per key. They are merged on read: each key's row comes from the newest folder that has it.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackframe import storage
from trackframe.errors import ConcurrentWriteError, SourceError
from trackframe.operators.joins import null_safe_join
from trackframe.operators.projections import union_by_name
from trackframe.operators.ranking import first_per_key
from trackframe.workspace import generate_unique_id

MAX_FOLDERS = 8
# Upserted rows are sorted by their key's hash bucket, so Parquet scans can skip unneeded buckets.
NUM_KEY_BUCKETS = 4_096

_BUCKET_COLUMN = "_bucket"
_BUCKETED_SUFFIX = "-bucketed"


@dataclass
class Version:
    """A snapshot of the tables at a target. Version 0 means nothing has been published yet."""

    spark: SparkSession
    target: str
    number: int
    tables: dict[str, dict]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> list[str]:
        if table not in self:
            raise SourceError(f"No table '{table}' is published at {self.target}")
        return [f"{self.target}/{folder}" for folder in self.tables[table]["folders"]]

    def read(self, table: str) -> DataFrame:
        return self._read(table, self.folders(table))

    def look_up(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Return the table's rows that match the keys in ``rows``, which must be unique by ``key``.

        Upserted folders are pruned to those keys' buckets. An unbucketed base requires a full scan.
        """
        buckets = [
            str(bucket) for (bucket,) in rows.select(_bucket(key)).distinct().collect()
        ]
        bucket_filter = f"{_BUCKET_COLUMN} IN ({', '.join(buckets) or 'NULL'})"

        def read_matching_rows(folder: str) -> DataFrame:
            stored_df = self._scan(table, [folder]).filter(
                bucket_filter if folder.endswith(_BUCKETED_SUFFIX) else "true"
            )
            return null_safe_join(stored_df, rows.select(key), [key], "left_semi")

        return _merge_layers_by_key(
            list(map(read_matching_rows, self.folders(table))), key
        )

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"]).add(
            _BUCKET_COLUMN, "integer"
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        key = self.tables[table].get("key")
        if not key or len(folders) == 1:
            return self._scan(table, folders).drop(_BUCKET_COLUMN)
        base_df, *delta_dfs = (self._scan(table, [folder]) for folder in folders)
        updates_df = _merge_layers_by_key(delta_dfs, key)
        # Spark broadcasts the keys of small deltas, which avoids shuffling the base.
        return null_safe_join(
            base_df.drop(_BUCKET_COLUMN), updates_df.select(key), [key], "left_anti"
        ).unionByName(updates_df)


class DraftVersion(Version):
    """The next, uncommitted version, initialized with the tables of the current one."""

    def new_folder(
        self,
        table: str,
        schema: StructType,
        keep: int | None = 0,
        key: str | None = None,
    ) -> str:
        """Register a new folder for ``table``, retaining its first ``keep`` folders (all if ``None``)."""
        folder = f"{table}/{self.number}-{generate_unique_id()}{_BUCKETED_SUFFIX if key else ''}"
        retained_folders = self.tables[table]["folders"][:keep] if table in self else []
        self.tables[table] = {
            "schema": schema.jsonValue(),
            "folders": [*retained_folders, folder],
            "key": key,
        }
        return f"{self.target}/{folder}"

    def _write(
        self,
        table: str,
        rows: DataFrame,
        keep: int | None,
        key: str | None = None,
        **options,
    ) -> DataFrame:
        folder = self.new_folder(table, rows.schema, keep, key)
        if key:
            rows = (
                rows.withColumn(_BUCKET_COLUMN, _bucket(key))
                .hint("rebalance", _BUCKET_COLUMN)
                .sortWithinPartitions(_BUCKET_COLUMN, key)
            )
        rows.write.options(**options).parquet(folder)
        return self._read(table, [folder])

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        return self._write(table, rows, keep=0)

    def append(self, table: str, rows: DataFrame, **options) -> DataFrame:
        """Append ``rows`` and return the written rows. ``options`` are passed to the Parquet writer."""
        return self._write(table, rows, keep=None, **options)

    def upsert(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``key``, and return the written rows.

        The table adopts the schema of ``rows``. New columns are null for existing rows.
        """
        written_df = self._write(table, rows, keep=None, key=key)
        self.compact(table)
        return written_df

    def retire(self, *tables: str) -> None:
        """Drop these tables from the new version. Their files remain for readers of earlier versions."""
        self.tables = {
            name: metadata
            for name, metadata in self.tables.items()
            if name not in tables
        }

    def compact(self, table: str) -> None:
        """Compact the newest folders of a table into one if it has more than ``MAX_FOLDERS``.

        An older folder is included only if it is at most twice the combined size of the newer ones, so the
        base is rewritten only once the deltas reach half of its size.
        """
        folders = self.folders(table)
        if len(folders) <= MAX_FOLDERS:
            return
        sizes = [storage.total_bytes(self.spark, folder) for folder in folders]
        retained_count = len(folders) - 2
        while retained_count and sizes[retained_count - 1] <= 2 * sum(
            sizes[retained_count:]
        ):
            retained_count -= 1
        self._write(
            table,
            self._read(table, folders[retained_count:]),
            retained_count,
            self.tables[table].get("key"),
        )


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_KEY_BUCKETS)).cast("int")


def _merge_layers_by_key(layers: list[DataFrame], key: str) -> DataFrame:
    """Merge ``layers``, keeping each key's row from the last layer that contains it."""
    combined_df = union_by_name(
        *[
            layer_df.withColumn("_layer", F.lit(index))
            for index, layer_df in enumerate(layers)
        ]
    )
    return (
        first_per_key(combined_df, [key], [F.desc("_layer")])
        if layers[1:]
        else combined_df
    ).drop("_layer", _BUCKET_COLUMN)


def _get_manifest_path(target: str, version_number: int) -> str:
    return f"{target}/_versions/{version_number}.json"


def _find_latest_version_number(spark: SparkSession, target: str) -> int:
    """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
    latest_number, step = 0, 1
    while step:
        if storage.exists(spark, _get_manifest_path(target, latest_number + step)):
            latest_number = latest_number + step
            step = step * 2
        else:
            step //= 2
    return latest_number


def current(spark: SparkSession, target: str) -> Version:
    """Return the latest published version at ``target``."""
    target = str(target).rstrip("/")
    version_number = _find_latest_version_number(spark, target)
    tables = (
        json.loads(storage.read_text(spark, _get_manifest_path(target, version_number)))
        if version_number
        else {}
    )
    return Version(spark, target, version_number, tables)


@contextmanager
def publish(spark: SparkSession, target: str) -> Iterator[DraftVersion]:
    """Yield a draft and commit it as the current version if the block modifies it and doesn't raise."""
    latest = current(spark, target)
    draft = DraftVersion(spark, latest.target, latest.number + 1, dict(latest.tables))
    yield draft
    if draft.tables == latest.tables:
        draft.number = latest.number
        return
    manifest_path = _get_manifest_path(draft.target, draft.number)
    if not storage.create_text(
        spark, manifest_path, json.dumps(draft.tables), generate_unique_id()
    ):
        raise ConcurrentWriteError(
            f"Another run published version {draft.number} of {draft.target} first"
        )
