"""Tests that file contents avoid extra shuffles when the file listing is too large to broadcast."""

from datetime import timedelta
from functools import partial
from hashlib import sha256
from pathlib import Path
from random import Random
from string import ascii_letters

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from feedwright.definitions.datasets import FileFormat
from feedwright.operators.joins import Lookup
from feedwright.plans.ingest import IngestJob, ingest_datasets
from feedwright.sources.drops import TableDropZone
from tests.support import NOW, assert_same_rows, dataset, frame
from tests.test_large_upserts import PAYLOAD_BYTES, FILES_SCHEMA, measure_shuffle_bytes

FILE_COUNT = 20

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_incompressible_texts():
    """Return random strings, totalling ``PAYLOAD_BYTES`` bytes, that shuffle compression cannot shrink."""
    rng = Random(0)
    return [
        "".join(rng.choices(ascii_letters, k=PAYLOAD_BYTES // FILE_COUNT))
        for _ in range(FILE_COUNT)
    ]


def make_table_drop(spark, contents, modified_at=lambda name: NOW):
    files = [
        (f"in/{name}", modified_at(name), len(content), content)
        for name, content in contents.items()
    ]
    return TableDropZone(frame(spark, FILES_SCHEMA, files))


def test_landing_does_not_shuffle_file_contents(spark, lake):
    contents = {
        f"{number:02}.csv": text.encode()
        for number, text in enumerate(make_incompressible_texts())
    }
    assert (
        measure_shuffle_bytes(
            spark,
            partial(
                IngestJob(lake, dataset(), NOW).land, make_table_drop(spark, contents)
            ),
        )
        < 0.25 * PAYLOAD_BYTES
    )
    assert {
        raw_file.name: raw_file.read_bytes()
        for raw_file in Path(lake.raw).rglob("*.csv")
    } == contents


def test_files_sharing_later_trigger_file_land_under_their_raw_keys(spark, lake):
    contents = {
        "A_DATA_1.dat": b"one",
        "A_DATA_1.dat.1": b"two",
        "A_DATA_1.trg": b"Run_Number\n7",
        "B_DATA_1.dat": b"",
    }
    drop_zone = make_table_drop(
        spark, contents, lambda name: NOW + timedelta(days=name.endswith(".trg"))
    )
    landed_files = (
        IngestJob(lake, dataset(paired=True), NOW).land(drop_zone).files.collect()
    )
    assert sorted(entry.file_name for entry in landed_files) == [
        "A_DATA_1.dat",
        "A_DATA_1.dat.1",
    ]
    for entry in landed_files:
        assert (entry.run_number, entry.sha256) == (
            7,
            sha256(contents[entry.file_name]).hexdigest(),
        )
        assert Path(lake.raw, entry.raw_key).read_bytes() == contents[entry.file_name]
        assert (
            Path(lake.raw, entry.trigger_raw_key).read_bytes()
            == contents["A_DATA_1.trg"]
        )
    assert not list(Path(lake.raw).rglob("B_*"))


@pytest.mark.parametrize("threshold", ["-1", "20k"], ids=["shuffled", "broadcast"])
def test_key_filter_false_positives_do_not_match(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    join_key = F.nullif(F.col("id") % 30_000, F.lit(0)).alias("id")
    matched_df = Lookup(spark.range(6000).select(join_key)).matching_in_place(
        spark.range(60_000).select(join_key), ["id"]
    )
    assert_same_rows(matched_df, [(number,) for number in range(1, 6000)] * 2)


def test_staged_and_quarantined_rows_get_file_metadata_without_shuffle(spark, lake):
    files = [
        (f"{number:02}.csv", number, text)
        for number, text in enumerate(make_incompressible_texts(), start=1)
    ]
    contents = {
        name: f"id,value\n{'1x'[number % 2]},{text}\n".encode()
        for name, number, text in files
    }
    job = IngestJob(lake, dataset(), NOW)
    job.land(make_table_drop(spark, contents))
    assert measure_shuffle_bytes(spark, job.stage) < 0.25 * PAYLOAD_BYTES
    (batch,) = job.ledger.batches()
    for table, expected in (
        (batch.quarantined, files[::2]),
        (batch.clean, files[1::2]),
    ):
        df = table.read().select("file_name", "sequence_number", "value", "stage_date")
        assert_same_rows(df, [(*file, NOW.date()) for file in expected])


def as_parquet(number, text):
    sink = pa.BufferOutputStream()
    parquet.write_table(pa.table({"id": [number], "value": [text]}), sink)
    return sink.getvalue().to_pybytes()


def as_lines(number, text):
    return f"id,value\n{number},{text}\n".encode()


@pytest.mark.parametrize(
    ("file_format", "content"),
    [(FileFormat("parquet"), as_parquet), (FileFormat(multiline=False), as_lines)],
    ids=["parquet", "lines"],
)
def test_natively_scanned_files_are_appended_without_shuffling_rows(
    spark, lake, file_format, content
):
    files = [
        (f"part{number}", number, text)
        for number, text in enumerate(make_incompressible_texts())
    ]
    drop_zone = make_table_drop(
        spark, {name: content(number, text) for name, number, text in files}
    )
    run_ingest = partial(
        ingest_datasets, lake, [dataset(file_format=file_format)], drop_zone, NOW
    )
    assert measure_shuffle_bytes(spark, run_ingest) < 0.25 * PAYLOAD_BYTES
    assert_same_rows(
        lake.table("stock", "items").read().select("source_data", "id", "value"), files
    )
