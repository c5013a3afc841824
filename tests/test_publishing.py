"""Tests for overwriting tables and exports without breaking concurrent readers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchlytics.sources import editions, folders
from matchlytics.sources.csv_files import read_csv, write_csv
from matchlytics.sources.store import Store
from matchlytics.sources.tables import replace_table, scan_table


def stop(*_):
    raise InterruptedError


def test_table_replacement_is_atomic(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    monkeypatch.setattr(folders, "_move", stop)
    original_df = replace_table(spark.range(3), path)
    with editions.new_edition(spark, path) as version_dir:
        spark.range(5).write.parquet(version_dir)
        assert scan_table(spark, path).count() == 3
    assert (original_df.count(), scan_table(spark, path).count()) == (3, 5)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "mark", stop)
        replace_table(spark.range(9), path)
    assert replace_table(scan_table(spark, path).filter("id > 0"), path).count() == 4
    replace_table(spark.range(1), path)
    assert len(list(Path(path).iterdir())) == 2


def test_versions_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    replace_table(spark.range(1), path)
    first_version_dir = editions.current_folder(spark, path)
    monkeypatch.setattr(editions, "_written_by_this_run", set())
    for n_rows in (2, 3, 4):
        replace_table(spark.range(n_rows), path)
    assert editions.superseded_folders(spark, path) == [first_version_dir]
    assert len(list(Path(path).iterdir())) == 3


def test_catalog_table_points_to_latest_version(spark, tmp_path):
    spark.sql(f"CREATE DATABASE league LOCATION '{tmp_path}/warehouse'")
    store = Store(spark, str(tmp_path / "the club's store"), "league")
    for n_rows in (3, 5, 2):
        store.replace("reports/ids", spark.range(n_rows))
        assert spark.sql("SELECT count(*) FROM league.reports_ids").first()[0] == n_rows

    with pytest.raises(ValueError, match="other columns"):
        store.replace("reports/ids", spark.range(1).withColumn("more", F.lit(1)))
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path / "elsewhere"), "league.reports_ids")
    assert (
        spark.table("league.reports_ids").count()
        == store.read("reports/ids").count()
        == 2
    )


@pytest.mark.parametrize(("renames_done", "rows_found"), [(0, 3), (1, 3), (2, 5)])
def test_export_is_readable_after_interrupted_swap(
    spark, tmp_path, monkeypatch, renames_done, rows_found
):
    path = str(tmp_path / "out.csv")
    schema = spark.range(0).schema
    write_csv(spark.range(3), path)
    # Allow one extra move, since the first only cleans up after a previous run.
    allowed_moves = iter([folders._move] * (1 + renames_done))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "_move", lambda *args: next(allowed_moves, stop)(*args))
        write_csv(spark.range(5), path)
    paths_before_read = sorted(tmp_path.iterdir())
    assert Path(path).exists() == (renames_done != 1)
    assert read_csv(spark, path, schema).count() == rows_found
    assert sorted(tmp_path.iterdir()) == paths_before_read

    write_csv(spark.range(7), path)
    assert read_csv(spark, path, schema).count() == 7
    assert sorted(child.name for child in tmp_path.iterdir()) == [
        "out.csv",
        "out.csv.spare",
    ]
