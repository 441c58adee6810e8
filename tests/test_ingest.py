"""Tests for ingestion across multiple runs, using real directories, interruptions and failures."""

import hashlib
import os
import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Check, Field, FileFormat
from feedwright.plans.ingest import InvalidDeliveryError, IngestJob, ingest_datasets
from feedwright.sources.drops import FolderDropZone
from feedwright.sources.raw import RawFiles
from tests import brute_force
from tests.built_tables import make_parquet_file
from tests.support import NOW, assert_same_rows, to_multiset, dataset


class FakeProvider:
    """Writes files to a drop zone folder with modification times one minute apart."""

    def __init__(self, spark, root):
        self.folder = root / "in"
        self.drop = FolderDropZone(spark, str(root))
        self.time = datetime(2024, 3, 1, tzinfo=UTC)

    def deliver(self, name, *lines, header="id,value"):
        self.deliver_bytes(
            name, "".join(f"{line}\n" for line in (header, *lines)).encode()
        )

    def deliver_bytes(self, name, content):
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        self.time += timedelta(minutes=1)
        os.utime(path, (0, self.time.timestamp()))

    def deliver_pair(self, stem, *lines):
        self.deliver(f"{stem}.dat", *lines)
        self.deliver(
            f"{stem}.trg", "1|20240229235959", header="Run_Number|Extract_End_DateTime"
        )


@pytest.fixture
def provider(spark, tmp_path):
    return FakeProvider(spark, tmp_path / "drop")


def values(job):
    return sorted(
        tuple(row) for row in job.loaded_rows().select("id", "value").collect()
    )


def snapshot_mtimes(lake):
    return {path: path.stat().st_mtime_ns for path in Path(lake.root).rglob("*")}


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", [(1, "a"), (2, "b"), (2, "c"), (3, "d")]),
        ("replace", [(2, "c"), (3, "d")]),
        ("upsert", [(1, "a"), (2, "c"), (3, "d")]),
    ],
)
def test_incremental_runs_apply_load_mode_and_rerun_is_noop(
    lake, provider, mode, expected
):
    job = IngestJob(lake, dataset(load_mode=mode, primary_key="id"), NOW)
    provider.deliver("z.csv", "1,a", "2,b")
    job.run(provider.drop)
    provider.deliver("y.csv", "2,c", "3,d")
    provider.deliver("x.csv")
    staged_df = job.run(provider.drop)
    assert values(job) == expected
    assert to_multiset(staged_df, "file_name", "sequence_number") == to_multiset(
        [("y.csv", 2), ("x.csv", 3)]
    )
    assert to_multiset(job.ledger.entries(), "loaded") == to_multiset([(True,)] * 3)

    mtimes_before = snapshot_mtimes(lake)
    assert not job.land(provider.drop).anything_new and job.run(provider.drop).isEmpty()
    assert snapshot_mtimes(lake) == mtimes_before


def test_populates_raw_stage_quarantine_and_target_layers(spark, lake, provider):
    definition = dataset(
        Field("id", "int", (Check("greater_than", 0),)), Field("value"), paired=True
    )
    job = IngestJob(lake, definition, NOW, folder_per_file=True)
    provider.deliver_pair("A_DATA_1", "1,a", "0,b")
    provider.deliver("B_DATA_2.dat", "2,waits for its trigger")

    (landed,) = job.land(provider.drop).files.collect()
    assert landed.raw_key == "ACME/SFTP/STOCK/ITEMS/2024/3/1/A_DATA_1.dat"
    for key, name in (
        (landed.raw_key, landed.file_name),
        (landed.trigger_raw_key, landed.trigger_name),
    ):
        assert Path(lake.raw, key).read_bytes() == (provider.folder / name).read_bytes()
    assert (
        landed.sha256
        == hashlib.sha256(Path(lake.raw, landed.raw_key).read_bytes()).hexdigest()
    )

    job.stage()
    stage_key = "ACME/SFTP/STOCK/ITEMS/2024/2/29/ITEMS_1.parquet"
    ledger_state = to_multiset(
        job.ledger.entries(), "run_number", "stage_key", "staged_at", "loaded"
    )
    assert ledger_state == to_multiset([(1, stage_key, NOW, False)])
    for root, expected in ((lake.stage, (1, "a")), (lake.quarantine, ("0", "b"))):
        (part_file,) = Path(root).rglob(
            "stage_date=2024-02-29/sequence_number=1/*.gz.parquet"
        )
        assert to_multiset(
            spark.read.parquet(str(part_file)), "id", "value"
        ) == to_multiset([expected])
    assert not job.target.exists

    job.load()
    assert_same_rows(job.target.read(), [(1, "a", NOW, "A_DATA_1.dat", None, None)])


@pytest.mark.parametrize(
    ("kind", "expected"), [("S3", [(1, "new")]), ("SFTP", [(1, "old")])]
)
def test_overwritten_files_are_reingested_only_for_s3(lake, provider, kind, expected):
    job = IngestJob(
        lake, dataset(source_kind=kind, load_mode="upsert", primary_key="id"), NOW
    )
    provider.deliver("a.csv", "1,old")
    job.run(provider.drop)
    record_ids = to_multiset(job.ledger.entries(), "record_id")
    provider.time -= timedelta(hours=1)
    provider.deliver("a.csv", "1,new")
    job.run(provider.drop)
    assert (
        values(job) == expected
        and to_multiset(job.ledger.entries(), "record_id") == record_ids
    )


@pytest.mark.parametrize("file_is_gone", [False, True])
@pytest.mark.parametrize("last_step", ["land", "stage", "apply"])
def test_file_is_appended_exactly_once_after_interrupted_run(
    spark, lake, provider, tmp_path, last_step, file_is_gone
):
    provider.deliver("a.csv", "1,a")
    interrupted_job = IngestJob(lake, dataset(), NOW)
    interrupted_job.land(provider.drop)
    if last_step != "land":
        interrupted_job.stage()
    if last_step == "apply":
        interrupted_job.apply()

    provider = FakeProvider(spark, tmp_path / "purged") if file_is_gone else provider
    provider.deliver("b.csv", "2,b")
    restarted_job = IngestJob(lake, dataset(), NOW)
    restarted_job.run(provider.drop)
    assert values(restarted_job) == [(1, "a"), (2, "b")]
    assert to_multiset(restarted_job.ledger.entries(), "loaded") == to_multiset(
        [(True,)] * 2
    )


def test_object_overwritten_after_staging_loads_only_latest_version(lake, provider):
    job = IngestJob(lake, dataset(source_kind="S3"), NOW)
    provider.deliver("a.csv", "1,kept")
    provider.deliver("b.csv", "2,withdrawn")
    job.land(provider.drop)
    job.stage()
    provider.deliver("b.csv", "2,new")
    assert to_multiset(
        job.run(provider.drop), "file_name", "sequence_number"
    ) == to_multiset([("b.csv", 3)])
    assert values(job) == [(1, "kept"), (2, "new")]


def test_empty_file_does_not_replace_target(lake, provider):
    job = IngestJob(lake, dataset(load_mode="replace"), NOW)
    for name, lines in (("a.csv", ["1,a"]), ("b.csv", [])):
        provider.deliver(name, *lines)
        job.run(provider.drop)
    assert values(job) == [(1, "a")]


def test_full_refresh_skips_empty_file_but_truncates_when_all_rows_are_invalid(
    lake, provider
):
    job = IngestJob(lake, dataset(paired=True), NOW)
    provider.deliver_pair("A_DATA_1", "1,a")
    provider.deliver_pair("A_ADHOC_2")
    job.run(provider.drop)
    assert values(job) == [(1, "a")]
    provider.deliver_pair("A_ADHOC_3", "not a number,b")
    job.run(provider.drop)
    assert values(job) == []


@pytest.mark.parametrize(
    ("seed", "key"), [(1, "id"), (2, "id"), (3, "id, part"), (4, "id, part")]
)
def test_single_pass_load_matches_file_by_file_load(
    lake, provider, as_if_large, seed, key
):
    rng, expected = random.Random(seed), []
    fields = Field("id", "int"), Field("part", "int"), Field("value", "int")
    definition = dataset(*fields, paired=True, load_mode="upsert", primary_key=key)
    for run_index in range(2):
        run_time = NOW + timedelta(days=run_index)
        for file_index in range(8):
            stem = f"A_{rng.choices(['DATA', 'RECON', 'ADHOC'], [6, 3, 1])[0]}_{run_index}{9 - file_index}"
            rows = [
                (
                    rng.choice([None, *range(1, 12)]),
                    rng.choice([None, 1]),
                    rng.choice([None, *range(1, 9)]),
                )
                for _ in range(rng.randrange(6))
            ]
            provider.deliver_pair(
                stem, *(",".join(str(value or "") for value in row) for row in rows)
            )
            if rows:
                mode = "replace" if "ADHOC" in stem else "upsert"
                brute_force.load_file(
                    expected,
                    rows,
                    f"{stem}.dat",
                    mode,
                    range(len(definition.key)),
                    run_time,
                )
        (job := IngestJob(lake, definition, run_time)).run(provider.drop)
        assert_same_rows(job.target.read(), expected)


def test_transform_hook_is_applied_before_load(lake, provider):
    def count_by_id(rows):
        return rows.aggregate(["id"], value=F.count("*"))

    provider.deliver("a.csv", "1,x", "1,y", "2,x")
    provider.deliver("b.csv", "2,x", "2,y", "2,z")
    job = IngestJob(
        lake,
        dataset(transform_hook=count_by_id, load_mode="upsert", primary_key="ID"),
        NOW,
    )
    job.run(provider.drop)
    assert values(job) == [(1, 2), (2, 3)]


def test_unreadable_file_fails_only_its_dataset_and_stays_pending(lake, provider):
    failing = dataset(file_prefix="a")
    healthy = dataset(dataset="parts", target_table="PARTS", file_prefix="b")
    disabled = replace(healthy, dataset="spares", target_table="SPARES", enabled=False)
    # Synthetic malformed file with an unterminated quote.
    provider.deliver("a.csv", '1,"never closed')
    provider.deliver("b.csv", "2,b")
    with pytest.raises(ExceptionGroup) as exc_info:
        ingest_datasets(lake, [failing, healthy, disabled], provider.drop, NOW)
    assert exc_info.group_contains(Exception, match="Cannot read .*a.csv")
    assert to_multiset(
        IngestJob(lake, failing, NOW).ledger.entries(), "file_name", "stage_key"
    ) == to_multiset([("a.csv", None)])

    provider.deliver("a.csv", "1,repaired")
    summary_df = ingest_datasets(lake, [failing, healthy, disabled], provider.drop, NOW)
    assert_same_rows(
        summary_df,
        [
            ("items", 1, 0, 1, 1, 0, 1),
            ("parts", 0, 0, 0, 0, 0, 1),
            ("spares", 0, 0, 0, 0, 0, 0),
        ],
    )


def test_supports_special_characters_in_column_names(lake, provider):
    provider.deliver("a.csv", "1;x", "1;y")
    fields = Field("Event ID", "int", (Check("not_null"),)), Field("Rx #. `no`")
    definition = dataset(
        *fields,
        file_format=FileFormat(field_sep=";"),
        load_mode="upsert",
        primary_key="event id",
    )
    job = IngestJob(lake, definition, NOW)
    job.run(provider.drop)
    assert (
        job.target.read().first().asDict().items()
        >= {"Event ID": 1, "Rx #. `no`": "y"}.items()
    )


def test_upsert_with_transform_hook_keeps_last_row_per_key(lake, provider):
    provider.deliver(
        "a.csv", *(f"{key},{value}" for value in ("old", "new") for key in range(100))
    )
    definition = dataset(
        transform_hook=lambda rows: rows.select("id", "value"),
        load_mode="upsert",
        primary_key="id",
    )
    (job := IngestJob(lake, definition, NOW)).run(provider.drop)
    assert values(job) == [(key, "new") for key in range(100)]


def test_source_columns_can_share_names_with_metadata_columns(lake, provider):
    provider.deliver("a.csv", "7,first,9,y", "7,last,1,n", ",refused,1,n")
    key_field = Field("sequence_number", "int", (Check("not_null"),))
    fields = (
        key_field,
        Field("file_name"),
        Field("Row_No", "int"),
        Field("passed", "bool"),
    )
    job = IngestJob(
        lake, dataset(*fields, load_mode="upsert", primary_key="sequence_number"), NOW
    )
    job.run(provider.drop)
    assert job.target.schema.names[:4] == [field.col_name for field in fields]
    assert_same_rows(
        job.target.read(), [(7, "last", 1, False, NOW, "a.csv", None, None)]
    )
    assert job.ledger.batches()[0].quarantined.read().first().failed_checks == [
        "sequence_number is NULL"
    ]


def test_parquet_object_with_unknown_column_fails_until_corrected(lake, provider):
    definition = dataset(
        source_kind="S3",
        file_format=FileFormat("parquet"),
        load_mode="upsert",
        primary_key="id",
    )
    job = IngestJob(lake, definition, NOW)
    provider.deliver_bytes("_a.parquet", make_parquet_file({"id": [1], "value": ["a"]}))
    provider.deliver_bytes("empty.parquet", b"")
    job.run(provider.drop)
    provider.deliver_bytes(
        "day=1/b c.parquet",
        make_parquet_file({"id": [2], "value": ["b"], "extra": [0]}),
    )
    with pytest.raises(ValueError, match="extra"):
        job.run(provider.drop)
    provider.deliver_bytes(
        "day=1/b c.parquet", make_parquet_file({"id": [2], "value": ["repaired"]})
    )
    job.run(provider.drop)
    assert values(job) == [(1, "a"), (2, "repaired")]


def test_missing_raw_file_or_drop_zone_fails_run(spark, lake, provider, tmp_path):
    provider.deliver("a.csv", "1,a")
    IngestJob(lake, dataset(), NOW).land(provider.drop)
    with pytest.raises(FileNotFoundError, match="a.csv is lost"):
        IngestJob(
            lake, dataset(), NOW, raw=RawFiles(str(tmp_path / "emptied"))
        ).resume()
    with pytest.raises(FileNotFoundError, match="no drop"):
        IngestJob(lake, dataset(), NOW).run(
            FolderDropZone(spark, str(tmp_path / "unmounted"))
        )


def test_header_mismatch_fails_run_until_file_is_resent(lake, provider):
    job = IngestJob(lake, dataset(check_headers=True), NOW)
    provider.deliver("a.csv", "2,1", header="value,id")
    with pytest.raises(InvalidDeliveryError, match="a.csv .* reordered"):
        job.run(provider.drop)
    provider.deliver("a.csv", "1,2", header='"ID", Value ,')
    job.run(provider.drop)
    assert values(job) == [(1, "2")]


def test_schema_is_inferred_on_first_run_and_reused(lake, provider):
    job = IngestJob(lake, replace(dataset(), column_defs=()), NOW)
    header = " Item No,Price,Ok,Note,Unused"
    provider.deliver("a.csv", "1,2,1,7,", header=header)
    provider.deliver("b.csv", "None,2.5,yes,seven,NaN", header=header)
    job.run(provider.drop)
    provider.deliver("c.csv", "3,4,0,8,9", header=header)
    job.run(provider.drop)
    expected = [
        (1, 2.0, True, "7", None),
        (None, 2.5, True, "seven", None),
        (3, 4.0, False, "8", "9"),
    ]
    assert to_multiset(
        job.target.read(), "item_no", "price", "ok", "note", "unused"
    ) == to_multiset(expected)


def test_catch_up_pairs_file_with_trigger_from_same_window(lake, provider):
    arrival_times = {
        "A_DATA_1.dat": (2, 0),
        "A_DATA_1.trg.1": (1, 5),
        "A_DATA_1.trg": (2, 5),
    }
    arrival_times |= {
        "B_DATA_2.dat": (3, 5),
        "B_DATA_2.trg": (4, 5),
        "C_DATA_3.dat": (3, 5),
    }
    for name, (day, hour) in arrival_times.items():
        provider.time = datetime(2024, 3, day, hour, tzinfo=UTC) - timedelta(minutes=1)
        provider.deliver(name)
    landed_df = IngestJob(lake, dataset(paired=True), NOW).catch_up(provider.drop).files
    expected = [("A_DATA_1.trg.1", datetime(2024, 3, 1)), ("B_DATA_2.trg", None)]
    assert to_multiset(landed_df, "trigger_name", "window.window_start") == to_multiset(
        expected
    )
