"""Tests that upserting a batch with too many keys to broadcast does not shuffle the whole target table."""

from functools import partial
from itertools import pairwise
from pathlib import Path
from random import Random
from string import ascii_letters

import pytest
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Field
from feedwright.operators import key_filter
from feedwright.operators.key_filter import BloomFilter
from feedwright.operators.loads import Upsert, with_audit_columns
from feedwright.plans.ingest import IngestJob, ingest_datasets
from feedwright.plans.loading import load, merge
from feedwright.sources.drops import FolderDropZone, TableDropZone
from feedwright.storage.tables import Table
from feedwright.streaming.loading import StreamingLoader
from feedwright.streaming.progress import StreamConfig
from tests.support import NOW, assert_same_rows, dataset, frame

ITEMS = "id bigint, value string"
FEED_SCHEMA = "file_name string, modified_at timestamp_ntz, row_no bigint, id string, value string"
FILES_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, file_bytes binary"
)
STORED = range(3000, 0, -1)
CHANGED = range(2900, 3100)
PAYLOAD_BYTES = 2_000_000

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_descending_rows(spark):
    """Return rows in descending ID order, so a shuffle join is detectable by its ascending output."""
    return spark.range(
        STORED.start, STORED.stop, STORED.step, numPartitions=2
    ).withColumn("value", F.lit("old"))


@pytest.fixture
def items(spark, lake):
    return lake.table("stock", "items").replace(
        with_audit_columns(make_descending_rows(spark), NOW, "first")
    )


def assert_merged_without_shuffle(table):
    rows = table.read().select("id", "value").collect()
    assert_same_rows(
        rows, (dict.fromkeys(STORED, "old") | dict.fromkeys(CHANGED, "new")).items()
    )
    unchanged_ids = [row.id for row in rows if row.value == "old"]
    assert sum(
        prev_id > next_id for prev_id, next_id in pairwise(unchanged_ids)
    ) > 0.9 * len(unchanged_ids)


def test_streaming_upsert_does_not_shuffle_unchanged_rows(spark, lake, items):
    input_dir = f"{lake.root}/inbox"
    stream_config = StreamConfig(f"{lake.root}/progress")
    for name, value in (("b", "new"), ("a", "late")):
        rows = [(name, NOW, key, str(key), value) for key in CHANGED]
        frame(spark, FEED_SCHEMA, rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
        loader = StreamingLoader(dataset(load_mode="upsert", primary_key="id"), items)
        loader.from_rows(stream_df, stream_config).awaitTermination()
    assert_merged_without_shuffle(items)


def test_rewrite_writes_key_ranges_without_shuffle_when_tasks_fill_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), range_rows=100_000)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    for start, value in enumerate(("even", "odd")):
        table.append(
            spark.range(start, 400_000, 2, numPartitions=1).withColumn(
                "value", F.lit(value)
            )
        )
    original_conf = spark.conf.get(conf_key)
    table.rewrite("id", spark.range(1), lambda df: df.where("id <> 0"))
    file_stats = (
        table.read()
        .groupBy("_metadata.file_path")
        .agg(F.count_distinct("value"), F.count("*"))
        .collect()
    )
    assert len(file_stats) >= 4 and {
        distinct_count for _, distinct_count, _ in file_stats
    } == {1}
    assert (
        sum(count for _, _, count in file_stats) == 399_999
        and spark.conf.get(conf_key) == original_conf
    )


@pytest.mark.parametrize(
    ("max_blocks", "most_others"), [(16_384, 1000), (3, 12_000)], ids=["roomy", "full"]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", max_blocks)
    matched, unmatched = BloomFilter(
        spark.range(20_000), F.xxhash64("id"), 20_000
    ).split(spark.range(60_000))
    matched, unmatched = (
        [row.id for row in df.collect()] for df in (matched, unmatched)
    )
    assert sorted(matched + unmatched) == list(range(60_000))
    assert min(unmatched) >= 20_000 and len(matched) < 20_000 + most_others


@pytest.mark.parametrize(
    ("stored", "given"),
    [("1L", "1"), ("0D", "-0D"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
    ids=["type", "sign", "collation"],
)
def test_equal_keys_match_across_representations(spark, stored, given):
    target_df = spark.sql(f"SELECT {stored} AS id, 'old' AS value")
    batch_df = spark.sql(f"SELECT {given} AS id")
    merged_df = Upsert.of_batch(
        batch_df.withColumn("value", F.lit("new")), ["id"]
    ).merged(target_df)
    assert_same_rows(merged_df.select("value"), [("new",)])


def test_upsert_updates_hot_keys_and_inserts_key_with_hash_collision(spark):
    schema = "id bigint, lot bigint, value string"
    target_df = frame(
        spark, schema, [(1, None, "old")] * 3000 + [(2, 2, "old"), (3, 3, "old")]
    )
    batch_df = frame(
        spark,
        schema,
        [(1, None, "hot"), (None, 1, "twin"), (2, 2, "cold"), (4, 4, "added")],
    )
    expected = [(1, None, "hot")] * 3000 + [
        (None, 1, "twin"),
        (2, 2, "cold"),
        (3, 3, "old"),
        (4, 4, "added"),
    ]
    assert_same_rows(
        Upsert.of_batch(batch_df, ["id", "lot"]).merged(target_df), expected
    )


def deliver(spark, root, provider, keys):
    """Write a data file and its trigger file, and return the dataset definition and drop zone."""
    stem = root / provider / f"{provider}_ITEMS_S0001_DATA_20240301000000"
    stem.parent.mkdir(parents=True)
    stem.with_suffix(".dat").write_text(
        "id,value\n" + "".join(f"{key},new\n" for key in keys)
    )
    stem.with_suffix(".trg").write_text(
        "Run_Number|Extract_Begin_DateTime|Extract_End_DateTime\n1||"
    )
    options = {
        "dataset": provider,
        "provider": provider,
        "source_path": f"{provider}/",
        "file_prefix": "ITEMS",
    }
    return dataset(
        paired=True, load_mode="upsert", primary_key="id", **options
    ), FolderDropZone(spark, str(root))


def test_feed_ingestion_does_not_shuffle_unchanged_rows(spark, lake, items, tmp_path):
    definition, drop_zone = deliver(spark, tmp_path / "drop", "ACME", CHANGED)
    IngestJob(lake, definition, NOW).run(drop_zone)
    assert_merged_without_shuffle(items)


def test_batch_load_does_not_shuffle_unchanged_rows(spark, items):
    load(
        items,
        frame(spark, ITEMS, [(key, "new") for key in CHANGED]),
        "upsert",
        key="id",
        clock=NOW,
        source="second",
    )
    assert_merged_without_shuffle(items)
    audit_counts_df = (
        items.read().groupBy("value", "source_data", "updated_on", "updated_by").count()
    )
    updated = ("new", "first", NOW, "SYSTEM", 101)
    inserted = ("new", "second", None, None, 99)
    assert_same_rows(
        audit_counts_df, [("old", "first", None, None, 2899), updated, inserted]
    )


def test_datasets_with_shared_target_do_not_shuffle_unchanged_rows(
    spark, lake, items, tmp_path
):
    acme, _ = deliver(spark, tmp_path / "drop", "ACME", CHANGED[:150])
    zenith, drop_zone = deliver(spark, tmp_path / "drop", "ZENITH", CHANGED[50:])
    summary_df = ingest_datasets(lake, [acme, zenith], drop_zone, NOW).select(
        "dataset", "rows_staged", "target_rows"
    )
    assert_same_rows(summary_df, [("ACME", 150, 3099), ("ZENITH", 150, 3099)])
    assert_merged_without_shuffle(items)


def test_nullable_composite_key_upsert_avoids_target_shuffle_and_preserves_other_columns(
    spark, lake
):
    lot_col = F.when(F.col("id") % 2 == 0, "even")
    table = lake.table("lots").replace(
        make_descending_rows(spark).withColumns({"lot": lot_col, "note": F.lit("kept")})
    )
    load(
        table,
        frame(spark, ITEMS, [(key, "new") for key in CHANGED]).withColumn(
            "lot", lot_col
        ),
        "upsert",
        key="id, lot",
    )
    assert_merged_without_shuffle(table)
    assert_same_rows(table.read().groupBy("note").count(), [("kept", 3000), (None, 99)])


def measure_shuffle_bytes(spark, action):
    """Run an action and return the shuffle bytes written by its tasks."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def make_incompressible_rows(spark):
    """Return rows with new IDs and random, incompressible values totaling ``PAYLOAD_BYTES`` bytes."""
    rng = Random(0)
    return frame(
        spark,
        "id bigint, value binary",
        [(-key, rng.randbytes(PAYLOAD_BYTES // 100)) for key in range(100)],
    )


def assert_shuffled_once(spark, table, batch_df, upsert):
    table.replace(
        with_audit_columns(batch_df.limit(10).withColumn("value", F.lit(b"old")), NOW)
    )
    assert PAYLOAD_BYTES < measure_shuffle_bytes(spark, upsert) < 1.5 * PAYLOAD_BYTES
    assert_same_rows(
        table.read().select("id", F.md5("value")), batch_df.select("id", F.md5("value"))
    )


def test_large_batch_is_shuffled_once(spark, lake):
    table = lake.table("blobs")
    batch_df = make_incompressible_rows(spark)
    upsert = partial(
        load, table, batch_df, "upsert", key="id", order_by=["id"], clock=NOW
    )
    assert_shuffled_once(spark, table, batch_df, upsert)


@pytest.mark.parametrize("threshold", ["-1", "1m"], ids=["shuffled", "broadcast"])
def test_key_only_batch_inserts_new_keys(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    batch_df = frame(
        spark, "id bigint, row_no bigint", [(1, 1), (2, 2), (2, 3), (None, 4)]
    )
    merged_df = Upsert.of_batch(batch_df, ["id"], ["row_no"]).merged(
        frame(spark, ITEMS, [(1, "old")])
    )
    assert_same_rows(merged_df, [(1, "old"), (2, None), (None, None)])


def test_multi_file_batch_is_shuffled_once(spark, lake):
    table = lake.table("blobs")
    batch_df = make_incompressible_rows(spark)
    feed_df = with_audit_columns(batch_df, NOW, "feed").withColumns(
        {"file_no": F.col("id") % 3, "row_no": F.col("id")}
    )
    build_upsert = partial(
        Upsert.of_files, feed_df, ["id"], NOW, file_order="file_no", row_order="row_no"
    )
    assert_shuffled_once(spark, table, batch_df, lambda: merge(table, build_upsert()))


def test_landing_does_not_shuffle_contents_when_file_names_can_be_broadcast(
    spark, lake, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    definition = dataset()
    contents = {
        f"{definition.file_prefix}{-key}.csv": bytes(value)
        for key, value in make_incompressible_rows(spark).collect()
    }
    files = [
        (definition.source_path + name, NOW, len(content), content)
        for name, content in contents.items()
    ]
    land_files = partial(
        IngestJob(lake, definition, NOW).land,
        TableDropZone(frame(spark, FILES_SCHEMA, files)),
    )
    assert measure_shuffle_bytes(spark, land_files) < 0.25 * PAYLOAD_BYTES
    assert {
        path.name: path.read_bytes() for path in Path(lake.raw).rglob("*.csv")
    } == contents


def test_large_batch_with_composite_key_is_shuffled_once(spark, lake):
    table = lake.table("blobs")
    batch_df = make_incompressible_rows(spark).withColumn(
        "lot", F.when(F.col("id") % 2 == 0, "even")
    )
    upsert = partial(
        load, table, batch_df, "upsert", key="id, lot", order_by=["id"], clock=NOW
    )
    assert_shuffled_once(spark, table, batch_df, upsert)


def test_composite_key_matching_is_null_safe(spark):
    schema = "id double, lot string, value string"
    keys = [(None, None), (None, ""), (0.0, None), (0.0, "")]
    target_df = frame(spark, schema, [(*key, "old") for key in keys] * 2)
    batch_df = frame(
        spark, schema, [(None, None, "new"), (-0.0, None, "new"), (None, "a", "added")]
    )
    expected_existing = [
        (None, None, "new"),
        (None, "", "old"),
        (0.0, None, "new"),
        (0.0, "", "old"),
    ] * 2
    assert_same_rows(
        Upsert.of_batch(batch_df, ["id", "lot"]).merged(target_df),
        [*expected_existing, (None, "a", "added")],
    )


def test_bloom_filter_build_shuffles_few_bytes_per_key(spark):
    keys_df = spark.range(200_000, numPartitions=2)
    assert (
        measure_shuffle_bytes(
            spark, partial(BloomFilter, keys_df, F.xxhash64("id"), 200_000)
        )
        < 10 * 200_000
    )


def deliver_incompressible_rows(spark, root, provider, keys):
    """Like ``deliver``, but with random values totaling ``PAYLOAD_BYTES`` bytes that shuffles cannot compress."""
    delivery = deliver(spark, root, provider, keys)
    rng = Random(provider)
    lines = (
        f"{key},{''.join(rng.choices(ascii_letters, k=PAYLOAD_BYTES // len(keys)))}\n"
        for key in keys
    )
    next((root / provider).glob("*.dat")).write_text("id,value\n" + "".join(lines))
    return delivery


@pytest.fixture
def few_files_many_keys(as_if_large, configure):
    """Set the broadcast threshold so file names and sequence numbers can be broadcast, but row keys cannot."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "500"})


@pytest.mark.usefixtures("few_files_many_keys")
def test_datasets_with_shared_target_each_shuffle_rows_once(
    spark, lake, items, tmp_path
):
    acme, _ = deliver_incompressible_rows(
        spark, tmp_path / "drop", "ACME", CHANGED[:100]
    )
    zenith, drop_zone = deliver_incompressible_rows(
        spark, tmp_path / "drop", "ZENITH", CHANGED[100:]
    )
    assert (
        measure_shuffle_bytes(
            spark, partial(ingest_datasets, lake, [acme, zenith], drop_zone, NOW)
        )
        < 3 * PAYLOAD_BYTES
    )
    loaded_df = items.read().where("value <> 'old'").select("id", F.length("value"))
    assert_same_rows(loaded_df, [(key, PAYLOAD_BYTES // 100) for key in CHANGED])
