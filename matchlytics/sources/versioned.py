"""Parquet tables updated incrementally through numbered versions.

Each version is a subfolder that becomes visible only once it is marked complete, so an interrupted
write leaves the previous version readable, and rewriting a committed version is a no-op. A version
contains only the changed rows. Only one writer per table is supported.

Compaction is tiered: once enough of the latest folders share a tier, they are merged into one
folder of the next tier, sorted by key. A table with n versions is therefore read from O(log n)
folders, each row is rewritten O(log n) times, and key lookups skip most of the data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlytics.scaling.windows import top_n_per_group
from matchlytics.sources import folders

REMOVED = "_removed"

_RUNS_PER_MERGE = 6


class _VersionRange(NamedTuple):
    """A *run*: the changes from versions ``first`` to ``last``. Tier 0 is a single version."""

    last: int
    tier: int
    first: int
    folder: str


class VersionedTable:
    """A table that upserts rows by ``key``, or is append-only if there is no key.

    Compacted folders are sorted by ``order``, which defaults to the key. If ``keep_history`` is
    false, only the two latest versions stay readable, and folders written by this instance are
    deleted once neither needs them. Folders from earlier job runs are never deleted, only listed by
    ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        keep_history: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order = list(order or key)
        self.keep_history = keep_history
        self._written: set[str] = set()
        self._schema: StructType | None = None

    def latest(self, upto: int | None = None) -> int | None:
        """Return the latest committed version at or before ``upto``, or None if there is none."""
        return max((run.last for run in self._runs(upto)), default=None)

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return self.latest(upto=version) == version

    def read_before(self, version: int) -> DataFrame | None:
        """Read the snapshot just before ``version``, or return None if no version precedes it."""
        has_prior_version = any(run.first < version for run in self._runs(None))
        return self.read(upto=version - 1) if has_prior_version else None

    def read(self, upto: int | None = None) -> DataFrame:
        """Read the snapshot as of version ``upto``, defaulting to the latest."""
        base, *deltas = required_runs = self._needed(upto)
        df = self._scan(required_runs)
        if deltas and self.key:
            unchanged_df = self._scan([base]).join(self._scan(deltas), self.key, "anti")
            df = unchanged_df.unionByName(self._newest(deltas))
        return df.filter(~F.col(REMOVED)).drop(REMOVED)

    def changes(self, after: int, upto: int | None = None) -> DataFrame:
        """Return the rows changed in versions ``(after, upto]``; deletes have ``REMOVED`` set."""
        return self._newest(
            [run for run in self._runs(upto) if run.last > after and not run.tier]
        )

    def superseded(self) -> list[str]:
        """List the folders that can be deleted if only the two latest versions must be readable."""
        runs = self._runs(None)
        if len(runs) < 2:
            return []
        required_runs = {*self._needed(None), *self._needed(runs[-1].last - 1)}
        return [
            run.folder
            for run in runs
            if run not in required_runs and run.last < runs[-1].last
        ]

    def write(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Append rows or upsert them by key; rows with ``REMOVED`` set to true are deleted."""
        latest = self.latest()
        if version is None:
            version = 0 if latest is None else latest + 1
        if latest is not None and version <= latest:
            if not self.has(version):
                raise ValueError(
                    f"{self.path} is at version {latest}; cannot add {version}"
                )
            return
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        self._store(changes_df, f"{version:012d}-changes")
        self._merge()
        if not self.keep_history:
            for folder in self._written.intersection(self.superseded()):
                fs, hadoop_path = folders.get_fs_and_path(self.spark, folder)
                fs.delete(hadoop_path, True)
                self._written.remove(folder)

    def _merge(self) -> None:
        while True:
            runs = self._needed(None)
            tier = runs[-1].tier
            start = max(
                (i + 1 for i, run in enumerate(runs) if run.tier != tier), default=0
            )
            if len(runs) - start < _RUNS_PER_MERGE:
                return
            df = self._newest(runs[start:])
            if not start:
                df = df.filter(~F.col(REMOVED))
            df = df.orderBy(*self.order) if self.order else df.hint("rebalance")
            self._store(
                df, f"{runs[-1].last:012d}-merged-{tier + 1}-{runs[start].first}"
            )

    def _store(self, df: DataFrame, name: str) -> None:
        folder = f"{self.path}/{name}"
        folders.require_replaceable(self.spark, folder)
        df.write.mode("overwrite").parquet(folder)
        folders.mark(self.spark, folder)
        self._written.add(folder)

    def _runs(self, upto: int | None) -> list[_VersionRange]:
        runs = []
        for name in folders.list_completed_children(self.spark, self.path):
            last, kind, *merge_info = name.split("-")
            if kind in ("changes", "merged") and (upto is None or int(last) <= upto):
                runs.append(
                    _VersionRange(
                        *map(int, [last, *(merge_info or (0, last))]),
                        f"{self.path}/{name}",
                    )
                )
        return sorted(runs)

    def _needed(self, upto: int | None) -> list[_VersionRange]:
        """Return the minimal set of runs covering all versions through ``upto``, oldest first."""
        runs, required_runs = self._runs(None), []
        for run in reversed(runs):
            if (
                run.last < required_runs[0].first
                if required_runs
                else upto is None or run.last <= upto
            ):
                required_runs.insert(0, run)
        if not required_runs:
            raise FileNotFoundError(f"{self.path} has no finished version")
        if not self.keep_history and upto is not None and upto < runs[-1].last - 1:
            raise FileNotFoundError(f"{self.path} no longer holds version {upto}")
        return required_runs

    def _scan(self, runs: Sequence[_VersionRange]) -> DataFrame:
        paths = [run.folder for run in runs]
        self._schema = self._schema or self.spark.read.parquet(*paths).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _newest(self, runs: Sequence[_VersionRange]) -> DataFrame:
        if len(runs) == 1 or not self.key:
            return self._scan(runs)
        # Version numbers are zero-padded, so the latest version's file path sorts last.
        df = self._scan(runs).withColumn("_file", F.col("_metadata.file_path"))
        return top_n_per_group(df, self.key, [F.desc("_file")]).drop("_file")
