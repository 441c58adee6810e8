"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import os
import shutil
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Check, Field
from feedwright.plans.loading import create_from_template
from feedwright.sinks.staging import StagedBatch
from feedwright.storage.tables import Table
from feedwright.streaming import ingest, totals
from feedwright.streaming.loading import StreamingLoader
from feedwright.streaming.progress import StreamConfig
from tests.support import NOW, assert_same_rows, to_multiset, dataset, frame

FEED_SCHEMA = "file_name string, modified_at timestamp_ntz, row_no bigint, id string, value string"
FILES_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, file_bytes binary"
)
FIELDS_WITH_CHECKS = (
    Field("id", "int"),
    Field("value", "string", (Check("not_null"),)),
)
OLD = datetime(2020, 1, 1, 5, 30)
NEW = datetime(2024, 1, 1, 5, 30)


class StreamHarness:
    """Feeds rows to a streaming job, restarting it from its checkpoint for each input batch."""

    def __init__(self, spark, root, schema, job, *job_args):
        self.spark = spark
        self.root = Path(root)
        self.schema = schema
        self.job = job
        self.arguments = job_args
        self.names = (str(self.root / f"progress{index}") for index in count())
        self.progress = next(self.names)

    def deliver(self, *rows):
        frame(self.spark, self.schema, rows).write.mode("append").parquet(
            str(self.root / "inbox")
        )
        self.run()

    def run(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            str(self.root / "inbox")
        )
        self.job(
            stream_df, *self.arguments, StreamConfig(self.progress)
        ).awaitTermination()

    def replay_last_batch(self):
        """Replay the last micro-batch by restarting from a copy of the checkpoint without its commit file."""
        last_commit = max(Path(self.progress, "commits").glob("[0-9]*"))
        ignored_files = {
            str(last_commit.parent): [last_commit.name, f".{last_commit.name}.crc"]
        }
        new_checkpoint = next(self.names)
        self.progress = shutil.copytree(
            self.progress,
            new_checkpoint,
            ignore=lambda folder, _: ignored_files.get(folder, []),
        )
        self.run()


def make_file_row(file_name, modified_at, content=b""):
    return f"in/{file_name}", modified_at, len(content), content


def test_each_file_is_staged_once(spark, lake):
    staged = StagedBatch(lake, dataset(*FIELDS_WITH_CHECKS))
    harness = StreamHarness(
        spark, lake.root, FILES_SCHEMA, ingest.stage_arriving_files, staged
    )
    harness.deliver(
        make_file_row("a.csv", NEW, b"h\n1,a\n1,a\n2,"),
        make_file_row("sub/b.csv", NEW, b"h\n9,z"),
    )
    harness.deliver(
        make_file_row("c.csv", OLD, b"h\n3,c"), make_file_row("empty.csv", OLD)
    )
    versions_before = staged.clean.version, staged.quarantined.version
    harness.replay_last_batch()
    harness.run()
    assert (staged.clean.version, staged.quarantined.version) == versions_before
    assert to_multiset(staged.clean.read(), "file_name", "id") == to_multiset(
        [("a.csv", 1), ("c.csv", 3)]
    )
    assert to_multiset(staged.quarantined.read(), "id", "failed_checks") == to_multiset(
        [("2", ["value is NULL"])]
    )


def test_watch_folder_ingests_files_regardless_of_age(spark, lake, tmp_path):
    staged = StagedBatch(lake, dataset(*FIELDS_WITH_CHECKS))
    input_dir = tmp_path / "the drop/in"
    input_dir.mkdir(parents=True)
    for file_name, modified_at in (("new 1+1%.csv", NEW), ("old.csv", OLD)):
        (input_dir / file_name).write_text("h\n1,a")
        os.utime(input_dir / file_name, (0, modified_at.timestamp()))
        files_df = ingest.watch_folder(spark, str(input_dir.parent))
        ingest.stage_arriving_files(
            files_df, staged, StreamConfig(f"{lake.root}/progress")
        ).awaitTermination()
    assert to_multiset(staged.clean.read(), "file_name") == to_multiset(
        [("new 1+1%.csv",), ("old.csv",)]
    )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "upsert",
            [(0, "stored"), (1, "new"), (None, "new"), (2, "old"), (None, "old")],
        ),
        (
            "append",
            [
                (0, "stored"),
                (1, "stored"),
                (1, "new"),
                (None, "new"),
                (1, "old"),
                (2, "old"),
                (None, "old"),
            ],
        ),
        ("replace", [(1, "new"), (None, "new")]),
    ],
)
def test_late_file_does_not_overwrite_newer_data(spark, lake, mode, expected):
    definition = dataset(*FIELDS_WITH_CHECKS, load_mode=mode, primary_key="id")
    target = lake.table("items")
    target.append(
        frame(spark, "id bigint, value string", [(0, "stored"), (1, "stored")])
    )
    harness = StreamHarness(
        spark, lake.root, FEED_SCHEMA, StreamingLoader(definition, target).from_rows
    )
    harness.deliver(("a", NEW, 1, "1", "new"), ("a", NEW, 2, None, "new"))
    harness.deliver(
        ("b", OLD, 1, "1", "old"), ("b", OLD, 2, "2", "old"), ("b", OLD, 3, "", "old")
    )
    harness.replay_last_batch()
    assert to_multiset(target.read(), "id", "value") == to_multiset(expected)


def test_file_stream_loads_new_table_and_quarantines_invalid_rows(spark, lake):
    definition = dataset(*FIELDS_WITH_CHECKS, load_mode="upsert", primary_key="id")
    loader = StreamingLoader(
        definition, lake.table("items"), lake.table("failed"), now=lambda: NOW
    )
    harness = StreamHarness(spark, lake.root, FILES_SCHEMA, loader.from_files)
    harness.deliver(make_file_row("a.csv", OLD, b"h\n1,a\n2,"))
    harness.deliver(make_file_row("b.csv", NEW, b"h\n1,b\nx,c"))
    harness.replay_last_batch()
    assert_same_rows(
        loader.target.read().drop("feed_position"),
        [(1, "b", NOW, "a.csv", NOW, "SYSTEM")],
    )
    assert to_multiset(loader.quarantine.read(), "file_name", "id") == to_multiset(
        [("a.csv", "2"), ("b.csv", "x")]
    )


def test_unpaired_file_state_persists_across_restarts(spark, lake):
    pairs_path = f"{lake.root}/pairs"
    definition = dataset(paired=True)
    harness = StreamHarness(
        spark,
        lake.root,
        FILES_SCHEMA,
        ingest.pair_arriving_files,
        definition,
        pairs_path,
    )
    harness.deliver(
        make_file_row("A_DATA_1.dat", NEW), make_file_row("a_DATA_1.trg", NEW)
    )
    harness.deliver(make_file_row("A_DATA_1.trg", OLD))
    harness.replay_last_batch()
    wait_seconds = int((OLD - NEW).total_seconds())
    assert_same_rows(
        spark.read.parquet(pairs_path),
        [("A_DATA_1.dat", "A_DATA_1.trg", NEW, wait_seconds)],
    )


def test_streaming_totals_accumulate_across_batches(spark, lake):
    table = lake.table("totals")

    def start_query(df, config):
        return totals.upsert_streaming_totals(
            df.groupBy("key").agg(F.sum("n").alias("total")), ["key"], table, config
        )

    harness = StreamHarness(spark, lake.root, "key string, n int", start_query)
    harness.deliver(("a", 1), (None, 2), ("b", 4))
    harness.deliver(("a", 8), (None, 16))
    harness.replay_last_batch()
    harness.deliver(("a", 32))
    assert_same_rows(table.read(), [("a", 41), (None, 18), ("b", 4)])


def test_duplicates_are_detected_across_batches(spark, lake):
    counts_table = lake.table("counts")
    seen_table = lake.table("seen")
    definition = dataset(*FIELDS_WITH_CHECKS)
    harness = StreamHarness(
        spark,
        lake.root,
        FEED_SCHEMA,
        totals.monitor_quality,
        definition,
        counts_table,
        seen_table,
    )
    harness.deliver(
        ("a", NEW, 1, "1", "x"), ("a", NEW, 2, "1", "x"), ("a", NEW, 3, "1", "")
    )
    harness.deliver(
        ("a", NEW, 4, "1", None),
        ("a", NEW, 5, None, "1"),
        ("b", NEW, 1, "1", "x"),
        ("c", OLD, 1, "x", "x"),
    )
    harness.replay_last_batch()
    expected = [
        (NEW.replace(minute=0), 2, 6, 2, 3, 1),
        (OLD.replace(minute=0), 1, 1, 0, 0, 1),
    ]
    assert_same_rows(totals.aggregate_hourly_health(counts_table.read()), expected)


def test_streamed_rows_get_unique_identity_values(spark, lake):
    template = "CREATE TABLE items (id BIGINT, value STRING, serial BIGINT GENERATED ALWAYS AS IDENTITY)"
    target = create_from_template(lake, template, "", "", "")
    harness = StreamHarness(
        spark,
        lake.root,
        FEED_SCHEMA,
        StreamingLoader(dataset(*FIELDS_WITH_CHECKS), target).from_rows,
    )
    harness.deliver(("a", OLD, 1, "1", "x"), ("a", OLD, 2, "2", "x"))
    harness.deliver(("b", NEW, 1, "1", "x"))
    assert (
        len({serial for (serial,) in target.read().select("serial").collect()} - {None})
        == 3
    )


def test_totals_upsert_rewrites_only_files_for_affected_days(spark, tmp_path):
    table = Table(spark, str(tmp_path / "totals"), range_rows=2)

    def start_query(df, config):
        return totals.upsert_streaming_totals(
            df.groupBy("hour").count(), ["hour"], table, config
        )

    harness = StreamHarness(spark, tmp_path, "hour timestamp_ntz", start_query)
    harness.deliver(*((NEW.replace(day=day),) for day in range(1, 11)))
    files_before = set(table.read().inputFiles())
    harness.deliver((NEW.replace(day=5),))
    assert (
        len(files_before) == 5
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_same_rows(
        table.read(), [(NEW.replace(day=day), 1 + (day == 5)) for day in range(1, 11)]
    )
