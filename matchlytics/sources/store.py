"""Storage for job outputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchlytics.sources.editions import current_folder
from matchlytics.sources.scratch import new_scratch_path
from matchlytics.sources.tables import replace_table, scan_table
from matchlytics.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Store:
    """A root folder with one named subfolder per output; other contents are left untouched.

    If ``database`` is set, it must exist, and replaced tables are also registered in the catalog.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create a store in the shared scratch space, which lasts until the application exits."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the base path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def location(self, name: str) -> str:
        """Return the folder containing the named output's current data files."""
        return current_folder(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table written by ``replace``."""
        return scan_table(self.spark, self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        catalog_name = self.database and f"{self.database}.{name.replace('/', '_')}"
        return replace_table(df, self.path(name), catalog_name)

    def versioned(self, name: str, *key: str) -> VersionedTable:
        """Return a versioned table that upserts by key, or is append-only if no key is given."""
        return VersionedTable(self.spark, self.path(name), key)

    def live(self, name: str, *key: str, order: Sequence[str] = ()) -> VersionedTable:
        """Return a versioned table for streaming, with history limited to the previous batch."""
        return VersionedTable(
            self.spark, self.path(name), key, order, keep_history=False
        )
