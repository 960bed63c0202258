"""A versioned Parquet table with atomic commits.

Each write goes to a new directory and is committed by moving a small manifest, which lists the
table's directories, into place. A job that fails midway leaves the previous version readable.
Keyed tables are hash-bucketed. An upsert writes only the rows for the affected keys, a lookup
scans only the matching buckets, and each bucket is compacted independently.
Concurrent writers are not supported.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.concurrency import get_shuffle_partitions
from riskloom.errors import InputError, MissingInputError
from riskloom.operators.joins import lookup_join
from riskloom.sources import files

# Compact after this many upserts or appends to keep reads cheap.
MAX_CHANGES = 16

_MIN_BUCKETS = 8

# Shuffle by bucket only if output files would otherwise have fewer cells than this.
_MIN_FILE_CELLS = 25_000


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Paths are ``{write}``, or ``{write}/_bucket={n}`` if keyed."""

    version: int
    schema: dict
    buckets: int
    snapshots: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    latest: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def only(self, buckets: Collection[int]) -> "_Manifest":
        snapshots = [
            folder for folder in self.snapshots if _parse_bucket_id(folder) in buckets
        ]
        changes = [
            folder for folder in self.changes if _parse_bucket_id(folder) in buckets
        ]
        return replace(self, snapshots=snapshots, changes=changes)


class VersionedTable:
    """A table whose commits are labelled so that retried writes can be detected."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | Sequence[str] = (),
        max_changes: int = MAX_CHANGES,
        buckets: int | None = None,
    ) -> None:
        """Lookups and upserts require a ``key``, which must be non-null with few rows per value.

        Rows are bucketed by the first key column. The number of ``buckets`` is fixed by the first
        write and defaults to the cluster's core count.
        """
        self._spark = spark
        self._path = path
        self._key = [key] if isinstance(key, str) else list(key)
        self._max_changes = max(2, max_changes)
        self._buckets = buckets or max(
            _MIN_BUCKETS, spark.sparkContext.defaultParallelism
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest_path("*") is not None

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._manifest_path(_validate_label(label)) is not None

    def notes(self) -> dict[str, Any]:
        """Return the user metadata stored with the latest commit."""
        return self._manifest().notes

    def live_folders(self) -> list[str]:
        """List the current data directories. Others can be deleted once no job reads old versions."""
        manifest = self._manifest()
        return [
            f"{self._path}/data/{name}"
            for name in (*manifest.snapshots, *manifest.changes)
        ]

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._rows(self._manifest())

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the first key column."""
        manifest = self._manifest()
        keys_df = lookup_df.select(self._key[0]).dropna().distinct()
        keys_per_bucket = dict(
            keys_df.groupBy(self._bucket(manifest)).count().collect()
        )
        df = self._rows(manifest.only(keys_per_bucket))
        num_keys = sum(keys_per_bucket.values())
        matched_df = lookup_join(
            df, keys_df, self._key[0], "left_semi", self._key[-1], lookup_rows=num_keys
        )
        return matched_df.to(df.schema)

    def upserted(self, label: str) -> DataFrame:
        """Return the rows written by the :meth:`upsert` with this label."""
        manifest = self._manifest(_validate_label(label))
        changes_df = self._scan_changes(manifest, manifest.latest)
        return changes_df.where("NOT _cleared").drop("_version", "_cleared")

    def replace(
        self, rows: DataFrame, label: str, *, expected_rows: int = 0, **notes: Any
    ) -> None:
        """Overwrite the table with ``rows``. The schema may differ from the previous version's.

        An ``expected_rows`` estimate lets a large write skip the shuffle by bucket.
        """
        previous = self._last(rows)
        manifest = _Manifest(
            previous.version + 1, rows.schema.jsonValue(), previous.buckets, notes=notes
        )
        self._commit(
            replace(manifest, snapshots=self._write(rows, manifest, expected_rows)),
            label,
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows to an unkeyed table, unless this label has already been committed.

        Uses tiered compaction, so each row is rewritten only a few times.
        """
        if self.has(label):
            return
        previous = self._last(rows)
        folders = [*previous.snapshots, *self._write(rows, previous)]
        num_appends = previous.version + 2
        while num_appends % self._max_changes == 0:
            num_appends //= self._max_changes
            tier_df = self._rows(
                replace(previous, snapshots=folders[-self._max_changes :])
            )
            folders[-self._max_changes :] = self._write(tier_df, previous)
        self._commit(
            replace(previous, version=previous.version + 1, snapshots=folders), label
        )

    def upsert(
        self,
        rows: DataFrame,
        label: str,
        cleared: DataFrame | None = None,
        *,
        expected_rows: int = 0,
        **notes: Any,
    ) -> None:
        """Insert ``rows``, deleting all existing rows whose key is in ``rows`` or ``cleared``."""
        previous = self._last(rows)
        version = previous.version + 1
        changes_df = rows.to(_to_nullable_schema(previous.schema)).selectExpr(
            "*", "false AS _cleared"
        )
        if cleared is not None:
            tombstones_df = cleared.selectExpr(*self._key, "true AS _cleared")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        latest = self._write(
            changes_df.selectExpr("*", f"{version} AS _version"),
            previous,
            expected_rows,
        )
        changes = [*previous.changes, *latest]
        manifest = replace(
            previous, version=version, changes=changes, latest=latest, notes=notes
        )
        self._commit(manifest, label)
        self._fold_crowded_buckets(manifest)

    def _fold_crowded_buckets(self, manifest: _Manifest) -> None:
        change_counts = Counter(map(_parse_bucket_id, manifest.changes))
        if to_compact := {
            bucket
            for bucket, count in change_counts.items()
            if count >= self._max_changes
        }:
            compacted = self._write(self._rows(manifest.only(to_compact)), manifest)
            unchanged = manifest.only(set(range(manifest.buckets)) - to_compact)
            updated = replace(
                unchanged,
                version=unchanged.version + 1,
                snapshots=[*unchanged.snapshots, *compacted],
            )
            self._commit(updated, f"_folded-{manifest.version}")

    def _rows(self, manifest: _Manifest) -> DataFrame:
        snapshot_df = self._scan(
            StructType.fromJson(manifest.schema), manifest.snapshots
        )
        if not manifest.changes:
            return snapshot_df
        changes_df = self._scan_changes(manifest, manifest.changes)
        is_latest = F.col("_version") == F.max("_version").over(
            Window.partitionBy(*self._key)
        )
        latest_df = changes_df.withColumn("_newest", is_latest).where(
            "_newest AND NOT _cleared"
        )
        changed_keys_df = changes_df.selectExpr(
            *(f"{name} AS _{name}" for name in self._key)
        )
        join_condition = [F.col(name) == F.col(f"_{name}") for name in self._key]
        unchanged_df = snapshot_df.join(changed_keys_df, join_condition, "left_anti")
        return unchanged_df.union(latest_df.drop("_version", "_cleared", "_newest"))

    def _bucket(self, manifest: _Manifest) -> Column:
        # Hash the key as a string so its bucket does not depend on the type width in a given batch.
        return F.expr(f"pmod(xxhash64(string({self._key[0]})), {manifest.buckets})")

    def _write(
        self, rows: DataFrame, manifest: _Manifest, expected_rows: int = 0
    ) -> list[str]:
        write_id = uuid.uuid4().hex
        path = f"{self._path}/data/{write_id}"
        if not self._key:
            rows.write.parquet(path)
            return [write_id]
        bucketed_df = rows.withColumn("_bucket", self._bucket(manifest))
        files_without_shuffle = get_shuffle_partitions(self._spark) * manifest.buckets
        if expected_rows * len(rows.columns) < files_without_shuffle * _MIN_FILE_CELLS:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
        bucketed_df.write.parquet(path, partitionBy="_bucket", compression="zstd")
        return [
            f"{write_id}/{bucket}"
            for bucket in files.names(self._spark, f"{path}/_bucket=*")
        ]

    def _commit(self, manifest: _Manifest, label: str) -> None:
        path = f"{self._path}/manifests/{manifest.version:010d}.{_validate_label(label)}.json"
        files.publish_json(self._spark, path, asdict(manifest))

    def _manifest_path(self, label: str) -> str | None:
        return files.find_last_glob_match(
            self._spark, f"{self._path}/manifests/*.{label}.json"
        )

    def _manifest(self, label: str = "*") -> _Manifest:
        path = self._manifest_path(label)
        if path is None:
            raise MissingInputError(
                f"nothing matching {label} has been stored in {self._path}"
            )
        return _Manifest(**files.read_json(self._spark, path))

    def _last(self, rows: DataFrame) -> _Manifest:
        """Return the latest manifest, or an empty one with the schema of ``rows`` if none exists."""
        if self.exists():
            return self._manifest()
        return _Manifest(-1, rows.schema.jsonValue(), self._buckets)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        paths = (f"{self._path}/data/{folder}" for folder in folders)
        df = self._spark.read.schema(schema).parquet(*paths)
        return df if folders else df.limit(0)

    def _scan_changes(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        return self._scan(
            schema.add("_cleared", "boolean").add("_version", "integer"), folders
        )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _to_nullable_schema(schema: dict) -> StructType:
    return StructType.fromJson(schema).toNullable()


def _validate_label(label: str) -> str:
    if not (label.isascii() and label.replace("-", "").replace("_", "").isalnum()):
        raise InputError(
            f"a label may hold only letters, digits, - and _, unlike {label!r}"
        )
    return label
