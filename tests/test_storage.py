"""Tests for lake path resolution and for table maintenance whose cost does not grow with table history."""

import posixpath
from pathlib import Path
from urllib.parse import urlparse

import pytest

from feedwright.sources.drops import FolderDropZone
from feedwright.storage.lake import Lake
from feedwright.storage.tables import Table
from tests.support import assert_same_rows, frame

SERIALS_SCHEMA = "shop string, `serial no.` bigint"


@pytest.fixture
def remote_by_default(spark):
    """Temporarily set ``fs.defaultFS`` to a dummy HDFS URI that is never contacted."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "hdfs://store:8020/")
    yield
    hadoop_conf.set("fs.defaultFS", original_fs)


def get_input_folders(df):
    return {posixpath.dirname(urlparse(file).path) for file in df.inputFiles()}


def test_path_without_scheme_resolves_to_default_file_system(spark, remote_by_default):
    assert (
        Lake(spark, "/data/lake").table("items").path
        == "hdfs://store:8020/data/lake/tables/items"
    )
    assert Table(spark, "/data/items").path == "hdfs://store:8020/data/items"
    assert FolderDropZone(spark, "/my drop").root == "hdfs://store:8020/my drop"
    for root in ("file:/mounted/lake", "s3a://bucket/lake"):
        assert Lake(spark, root).root == root
    with pytest.raises(ValueError, match="must be absolute"):
        Lake(spark, "lake")


def test_incremental_max_reads_each_folder_once(spark, lake, tmp_path):
    external_path = str(tmp_path / "original")
    frame(spark, SERIALS_SCHEMA, [("a", 7), ("b", 2)]).coalesce(1).write.parquet(
        external_path
    )
    table = lake.table("serials").adopt(external_path, SERIALS_SCHEMA)
    table.append(frame(spark, SERIALS_SCHEMA, [("b", 4), (None, 1)]).coalesce(1))
    assert_same_rows(
        table.highest("serial no.", ["shop"]), [("a", 7), ("b", 4), (None, 1)]
    )

    for file in table.read().inputFiles():
        Path(urlparse(file).path).write_text(
            "made up for the test: no longer Parquet, so reading it would fail"
        )
    table.append(frame(spark, SERIALS_SCHEMA, [("a", 3), ("b", 9)]).coalesce(1))
    for _ in range(2):
        assert_same_rows(
            table.highest("serial no.", ["shop"]), [("a", 7), ("b", 9), (None, 1)]
        )
    (unused_folder,) = table.unused_folders()
    assert unused_folder not in get_input_folders(table.read()) | get_input_folders(
        table.highest("serial no.", ["shop"])
    )


def test_compaction_merges_small_appends_and_skips_large_ones(spark, tmp_path):
    table = Table(spark, str(tmp_path), compact_every=4, small_bytes=10_000)
    large_folders = get_input_folders(
        table.append(spark.range(5, 20_000, numPartitions=1), {"first": True})
    )
    for i in range(5):
        snapshot_df = table.read()
        appended_df = table.append(spark.range(i, i + 1, numPartitions=1), {"last": i})
        assert (
            large_folders < get_input_folders(table.read())
            and len(get_input_folders(table.read())) <= 4
        )
    assert_same_rows(appended_df, [(4,)])
    assert sorted(table.read().toArrow()["id"].to_pylist()) == list(range(20_000))
    assert snapshot_df.count() == 19_999 and (
        table.mark("first"),
        table.mark("last"),
    ) == (True, 4)
