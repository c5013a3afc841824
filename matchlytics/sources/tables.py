"""Read and overwrite entire Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlytics.schemas import TABLES
from matchlytics.sources import editions


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Fail fast if ``df`` is missing a required column, naming ``source`` in the error."""
    existing_cols = set(df.columns)
    missing = [name for name in required_cols if name not in existing_cols]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def scan_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain Parquet, or the current edition of a table written by ``replace_table``.

    If ``schema`` is given, select exactly its columns and cast them to its types.
    """
    df = spark.read.parquet(editions.current_folder(spark, path))
    if schema is None:
        return df
    require_columns(df, schema.names, path)
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return scan_table(spark, table_path(data_dir, name), TABLES[name])


def replace_table(
    df: DataFrame, path: str, catalog_name: str | None = None
) -> DataFrame:
    """Atomically overwrite a table and return a DataFrame backed by the written files.

    Readers always see a complete snapshot, and ``df`` may itself read from the previous one. If
    ``catalog_name`` is given, the table is also registered in the catalog under that name.
    """
    spark = df.sparkSession
    if catalog_name:
        editions.require_switchable(spark, catalog_name, path, df.schema)
    with editions.new_edition(spark, path) as folder:
        df.write.parquet(folder)
    if catalog_name:
        editions.switch_location(spark, catalog_name, folder, df.schema)
    return spark.read.schema(df.schema).parquet(folder)
