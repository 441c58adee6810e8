"""Tests for cluster-specific behaviour: fault tolerance and query plans that scale to large tables."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedwright.dispensing import (
    extracts,
    extracts_sql,
    feed_quality,
    ingestion,
    ingestion_sql,
    reporting,
    reporting_sql,
)
from feedwright.operators.joins import Lookup
from feedwright.operators.loads import Upsert
from feedwright.sinks.exports import write_file
from feedwright.sinks.layouts import csv_layout
from feedwright.sources.drops import FolderDropZone
from feedwright.sources.readers import read_files
from feedwright.storage import concatenation, files, scratch
from tests.support import assert_matches_sql, dataset, frame


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark._jvm.org.apache.spark.SparkEnv.get().executorId()

    def remove_shuffle_output():
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            tracker.removeOutputsOnExecutor(executor_id)
            # Back off exponentially so that stages eventually complete, even on a slow machine.
            delay_seconds *= 1.1

    thread = threading.Thread(target=remove_shuffle_output)
    thread.start()
    yield
    assert thread.is_alive()
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingestion.resume_stopped_ingest, ingestion_sql.ORDERS_AFTER_UNLOADED_FILES),
        (extracts.export_csv, extracts_sql.ORDERED_RECORDS),
        (reporting.run_scheduled_reports, reporting_sql.SCHEDULED_FILES),
    ],
    ids=["ingest", "export", "report"],
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, small_data_dir, as_if_large, losing_shuffle_output, job, sql
):
    assert_matches_sql(job(spark, small_data_dir), sql, small_data_dir)


def test_task_retry_does_not_duplicate_rows_in_file(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the first attempt dies")
            yield batch

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    write_file(
        df, str(tmp_path), "ids.csv", csv_layout(df.schema, header=False), in_order=True
    )
    assert (tmp_path / "ids.csv").read_text().split() == [
        str(i) for i in range(100_000)
    ]


def test_files_can_be_written_listed_and_read_by_uri(spark, tmp_path, monkeypatch):
    fake_s3 = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(
        files._remote_filesystem_cache, "s3://bucket/", (fake_s3, "bucket")
    )
    df = spark.range(1000)
    write_file(
        df,
        "s3a://bucket/my drop",
        "in/a/1%.csv",
        csv_layout(df.schema),
        order_by=["id"],
        piece_bytes=10,
    )
    assert (tmp_path / "bucket/my drop/in/a/1%.csv").read_text().split() == [
        "id",
        *map(str, range(1000)),
    ]

    drop_zone = FolderDropZone(spark, "s3a://bucket/my drop")
    items_dataset = dataset(source_kind="S3")
    files_df = drop_zone.with_source(
        items_dataset, Lookup(drop_zone.listing(items_dataset))
    )
    records_df = read_files(
        files_df, items_dataset.file_format, items_dataset.column_defs
    )
    assert records_df.groupBy("file_name").count().collect() == [("a/1%.csv", 1000)]


def test_writes_one_part_per_task_when_filesystem_supports_concat(
    spark, tmp_path, monkeypatch
):
    fake_hdfs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(
        files._remote_filesystem_cache, "hdfs://store/", (fake_hdfs, "store")
    )
    original_hadoop_path = concatenation.hadoop_path
    part_sizes = {}

    def fake_hadoop_path(session, location):
        part_sizes.update(
            (path.name, path.stat().st_size)
            for path in tmp_path.glob("store/out/.parts-*/*")
        )
        filesystem, path = original_hadoop_path(
            session, location.replace("hdfs://", f"{tmp_path}/")
        )
        return filesystem.getRaw(), path

    monkeypatch.setattr(concatenation, "hadoop_path", fake_hadoop_path)
    df = spark.range(10_000, 22_000, numPartitions=12)
    manifest_df = write_file(
        df,
        "hdfs://store/out",
        "ids.csv",
        csv_layout(df.schema),
        in_order=True,
        piece_bytes=100,
    )
    expected = "".join(
        f"{line}\r\n" for line in ["id", *range(10_000, 22_000)]
    ).encode()
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "store/out").iterdir()
    } == {"ids.csv": expected}
    assert manifest_df.first().size_bytes == len(expected)
    assert sorted(part_sizes.values()) == [7000] * 11 + [7004]


def test_lookup_is_materialized_and_counted_in_one_job_despite_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the first attempt dies")

    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "lookup")
    lookup = Lookup(
        spark.range(30_000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        lookup.count == 30_000
        and len(sc.statusTracker().getJobIdsForGroup("lookup")) == 1
    )


def test_empty_lookup_has_zero_count(spark):
    ids_df = spark.range(10)
    empty_dfs = [
        ids_df.limit(0),
        ids_df.where("id < 0"),
        ids_df.join(ids_df.where("id < 0").distinct(), "id"),
    ]
    assert [Lookup(df).count for df in empty_dfs] == [0, 0, 0]


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), files.create(str(tmp_path / "a.csv")) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(
        master="spark://master:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_top_regions_report_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, small_data_dir, plan
):
    query_plan = plan(reporting.top_regions_report(spark, small_data_dir))
    assert (
        query_plan.count("ReadSchema") == 1
        and "GreaterThanOrEqual(order_date,20240401000000)" in query_plan
    )
    assert (
        "note" not in query_plan
        and "WindowGroupLimit" in query_plan
        and "SinglePartition" not in query_plan
    )


def test_row_validation_uses_one_shuffle_and_no_python_udfs(
    spark, small_data_dir, plan
):
    query_plan = plan(feed_quality.quality_clean_rows(spark, small_data_dir))
    assert (
        query_plan.count("hashpartitioning") == 1
        and "Python" not in query_plan
        and "Arrow" not in query_plan
    )


def test_small_upsert_does_not_shuffle_target(spark, plan):
    target_df = spark.range(10**12).select("id", F.lit("old").alias("value"))
    merged_df = Upsert.of_batch(
        frame(spark, "id bigint, value string", [(1, "new")]), ["id"]
    ).merged(target_df)
    assert "SortMergeJoin" not in plan(merged_df)


def test_replaced_files_are_not_read_after_rewrite(spark, lake):
    table = lake.table("items")
    table.append(spark.range(4, numPartitions=2))
    replaced_files = list(Path(table.path).rglob("*.parquet"))
    table.rewrite("id", spark.range(1), lambda df: df.where("id <> 0"))
    for file in replaced_files:
        file.write_text("made up for the test: no longer Parquet")
    assert sorted(row.id for row in table.read().collect()) == [1, 2, 3]
