"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place exposes readers to partial writes. Instead, each write adds files and
commits a small manifest that lists the table's current files. Upserts are copy-on-write: they
rewrite the files that contain matching keys, so every read remains a plain scan.
"""

import operator
import time
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep import schemas
from doorstep.operators.joins import join_null_safe
from doorstep.sources.files import Folder, escape_glob
from doorstep.sources.parquet import read_parquet, write_parquet

# How long replaced files are retained for readers still using an older snapshot.
GRACE_PERIOD = timedelta(hours=6)
# Streams write often. Once this many writes have left small files, the next write compacts them.
MAX_SMALL_WRITES = 64
_SMALL_FILE_BYTES = 32 * 2**20


class ConcurrentWriteError(RuntimeError):
    """Another job committed after this job's read. The write had no effect and can be retried."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table."""

    number: int = 0
    # File sizes in bytes, keyed by path relative to the table folder, or by URI for external files.
    files: dict[str, int] = field(default_factory=dict)
    # The last committed micro-batch id, and running metrics committed with the data.
    batch: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table with ``schema`` stored at ``path``. Upserts require ``key``; matching is null-safe.

    Each write returns its input row count. Streaming writes pass a ``batch_id`` for idempotency:
    if the stream replays that batch after a failure, the write is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.folder = Folder(spark, path)
        self._partition_by = partition_by
        self._records = Folder(spark, self.folder.path_of("_versions"))
        self._version = Version()
        self._last_read: Version | None = None
        self._replaced_at: dict[str, float] = {}

    @property
    def version(self) -> Version:
        """The latest version. Manifests are listed once; later calls only check for newer ones."""
        number = self._version.number or max(
            (int(name.removesuffix(".json")) for name in self._records.names("*.json")),
            default=0,
        )
        while self._records.exists(f"{number + 1}.json"):
            number += 1
        if number != self._version.number:
            self._version = Version(**self._records.read_json(f"{number}.json"))
        return self._version

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes.

        Pass a materialized ``keys`` DataFrame to read only the rows with those keys.
        """
        self._last_read = self.version
        rows = self.scan(self._last_read.files)
        if keys is not None and self._last_read.files:
            rows = self._having(rows, keys)
        return rows.select(self.schema.names)

    def read_marked(self, flag_col: str, since: int) -> DataFrame:
        """Read all rows, flagging in ``flag_col`` those written after version ``since``."""
        is_newer = F.coalesce("_version", F.lit(0)) > since
        return self.scan(self.version.files).select(
            *self.schema.names, is_newer.alias(flag_col)
        )

    def scan(self, files: Collection[str]) -> DataFrame:
        """Read the given data files, including the ``_version`` that added each row."""
        paths = [escape_glob(self.folder.path_of(name)) for name in files]
        options = {"basePath": self.folder.path} if self._partition_by else {}
        stored_schema = schemas.schema(self.schema, _version=schemas.LONG)
        return read_parquet(self.spark, stored_schema, *paths, **options)

    def start_from(self, parquet_path: str) -> None:
        """Shallow-clone a plain Parquet table, without copying or modifying its files."""
        files = Folder(self.spark, parquet_path).data_files()
        self._commit(Version(self.version.number + 1, files))

    def truncate(self) -> None:
        self._commit(Version(self.version.number + 1))

    def overwrite(
        self, rows: DataFrame, batch_id: str | None = None, **metadata: Any
    ) -> int:
        """Replace all rows."""
        if not (version := self._next_version(batch_id, metadata)):
            return 0
        return self._write(replace(version, files={}), self._stamped(rows, version))

    def append(
        self, rows: DataFrame, batch_id: str | None = None, **metadata: Any
    ) -> int:
        version = self._next_version(batch_id, metadata)
        return self._add(version, rows, holders=set()) if version else 0

    def upsert(
        self, rows: DataFrame, batch_id: str | None = None, **metadata: Any
    ) -> int:
        """Upsert ``rows``, replacing all rows with a matching key. Input keys must be unique."""
        if not (version := self._next_version(batch_id, metadata)):
            return 0
        if not version.files:
            return self._add(version, rows, holders=set())
        rows = rows.select(self.schema.names).persist()
        try:
            key_locations = self.scan(version.files).select(
                *self.key, "_metadata.file_path"
            )
            matches = (
                self._having(key_locations, rows)
                .select("file_path")
                .distinct()
                .collect()
            )
            return self._add(
                version, rows, {self.folder.name_of(unquote(f)) for (f,) in matches}
            )
        finally:
            rows.unpersist()

    def purge(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Delete files that this instance wrote and later replaced, after ``grace_period``.

        Files written by other runs are never deleted.
        """
        for name, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= grace_period.total_seconds():
                self.folder.remove_own(name)
                del self._replaced_at[name]

    def unused_files(self) -> list[str]:
        """List data files the current version doesn't reference, for storage retention policies."""
        all_files = self.folder.data_files()
        live_files = self.version.files
        return sorted(
            uri for uri in all_files if self.folder.name_of(uri) not in live_files
        )

    def _next_version(
        self, batch_id: str | None, metadata: dict[str, Any]
    ) -> Version | None:
        """Return the next version, or None for a replayed batch.

        Its number will conflict on commit if another writer has committed since the last read.
        """
        base = self._last_read or self.version
        if batch_id is not None and batch_id == base.batch:
            return None
        return Version(
            base.number + 1, base.files, batch_id or base.batch, base.notes | metadata
        )

    def _having(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``rows`` with ``keys``, using range filters so Parquet statistics skip files.

        Ranges are computed per key length, so that a few outliers don't span the whole table.
        """
        key_col = F.col(self.key[0])
        bounds = (
            keys.groupBy(F.length(key_col) % 32)
            .agg(F.min(key_col), F.max(key_col))
            .toArrow()
        )
        ranges = zip(bounds[1].to_pylist(), bounds[2].to_pylist())
        filters = [
            key_col.isNull() if low is None else key_col.between(low, high)
            for low, high in ranges
        ]
        candidates = rows.filter(reduce(operator.or_, filters, F.lit(False)))
        return join_null_safe(
            candidates, keys.select(self.key).distinct(), self.key, "left_semi"
        )

    def _stamped(self, rows: DataFrame, version: Version) -> DataFrame:
        return rows.select(
            *self.schema.names, F.lit(version.number).cast("long").alias("_version")
        )

    def _add(self, version: Version, rows: DataFrame, holders: set[str]) -> int:
        """Write ``rows`` plus the unmatched rows of ``holders``, the files with matching keys."""
        to_compact = {
            name for name, size in version.files.items() if size < _SMALL_FILE_BYTES
        } - holders
        if len({name.split("/")[0] for name in to_compact}) < MAX_SMALL_WRITES:
            to_compact = set()
        output = self._stamped(rows, version)
        if holders:
            output = output.union(
                join_null_safe(self.scan(holders), rows, self.key, "left_anti")
            )
        if to_compact:
            output = output.union(self.scan(to_compact))
        if version.files and self.key:
            # Sort by version before key, so cold rows end up in files that are never rewritten.
            output = output.sort(*self._partition_by, "_version", *self.key)
        elif to_compact or self._partition_by:
            output = output.hint("rebalance", *self._partition_by)
        retained_files = dict(version.files)
        for name in holders | to_compact:
            del retained_files[name]
        return self._write(replace(version, files=retained_files), output)

    def _write(self, version: Version, rows: DataFrame) -> int:
        # Use a Hive-style partition name, so Spark can read several partitioned writes in one scan.
        name = self.folder.new_name("write=v")
        self._replaced_at[name] = time.monotonic()
        path = self.folder.path_of(name)
        is_new = F.col("_version") == version.number
        row_count = write_parquet(
            rows, path, partition_by=self._partition_by, counting=is_new
        )
        new_files = {
            self.folder.name_of(f): size
            for f, size in self.folder.data_files(name).items()
        }
        del self._replaced_at[name]
        self._commit(
            replace(version, files=dict(sorted((version.files | new_files).items())))
        )
        return row_count

    def _commit(self, version: Version) -> None:
        self._last_read = None
        try:
            self._records.create_json(f"{version.number}.json", asdict(version))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another job has changed {self.folder.path}"
            ) from exc
        live_dirs = {name.split("/")[0] for name in version.files}
        for name in filter(
            self.folder.owns, self._version.files.keys() - version.files.keys()
        ):
            write_dir = name.split("/")[0]
            self._replaced_at[name if write_dir in live_dirs else write_dir] = (
                time.monotonic()
            )
        self._version = version
        self.purge()
