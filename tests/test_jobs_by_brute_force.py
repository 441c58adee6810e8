"""Tests for built-in jobs with no SQL equivalent, using brute-force references or invariant checks."""

from collections import defaultdict

import pyarrow as pa
import pytest
from pyarrow import parquet

from feedwright.dispensing import (
    deliveries,
    feed_quality,
    identifiers,
    ingestion,
    monitoring,
    reporting,
)
from feedwright.dispensing.identifiers_sql import PATIENTS_WITHOUT_OBFUSCATED_ID
from feedwright.dispensing.reporting_sql import NEW_SNAPSHOT_VALUES
from feedwright.dispensing.tables import CLOCK, ORDER_COLUMNS
from feedwright.dispensing.tables_sql import VALIDATED_FEED_CTES, TIMED_LINES_CTE
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

DATASET_JOBS = {
    "hub_orders": ingestion.ingest_paired_feed,
    "service_events": ingestion.ingest_gzip_feed,
    "shipments": ingestion.ingest_tar_archives,
    "stock_counts": ingestion.ingest_changed_objects,
    "price_lists": ingestion.ingest_workbooks,
    "copay_claims": ingestion.ingest_parquet_objects,
}
SCAN_JOBS = {
    "hub_orders": deliveries.scan_pipe_feed,
    "service_events": deliveries.scan_csv_gzip,
    "shipments": deliveries.scan_tar_member,
    "stock_counts": deliveries.scan_csv,
    "copay_claims": deliveries.scan_parquet,
}


def read_stored_orders(data_dir):
    return [tuple(row.values()) for row in brute_force.table(data_dir, "order_lines")]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("name", DATASET_JOBS)
def test_ingestion_matches_file_by_file_load(spark, data_dir, name):
    target = read_stored_orders(data_dir) if name == "hub_orders" else []
    assert brute_force.ingest(data_dir, brute_force.definitions(data_dir)[name], target)
    assert_same_rows(DATASET_JOBS[name](spark, data_dir), target)


def test_ingest_all_datasets_reports_file_and_row_counts(spark, data_dir):
    targets = defaultdict(list, ORDER_LINES=read_stored_orders(data_dir))
    expected = []
    for name, definition in sorted(brute_force.definitions(data_dir).items()):
        files = brute_force.ingest(
            data_dir, definition, target := targets[definition["target_table"]]
        )
        counts = [
            (1, not file.rows_read, file.rows_read, len(file.clean), file.quarantined)
            for file in files
        ]
        expected.append((name, *map(sum, zip([0] * 5, *counts)), target))
    assert_same_rows(
        ingestion.ingest_all_datasets(spark, data_dir),
        [(*row[:-1], len(row[-1])) for row in expected],
    )


def test_paired_files_are_landed_with_their_triggers(spark, data_dir):
    definition = brute_force.definitions(data_dir)["hub_orders"]
    files = brute_force.list_dataset_files(data_dir, definition)
    already_landed = {
        entry["file_name"]
        for entry in brute_force.get_ledger_entries(data_dir, definition)
    }

    def get_mtime(name):
        return files[name]["modified_at"].replace(microsecond=0)

    def build_raw_key(name):
        return (
            "HUB/SFTP/DISPENSING/ORDER_LINES/{0.year}/{0.month}/{0.day}/".format(
                get_mtime(name)
            )
            + name
        )

    expected = []
    for name in files.keys() - already_landed:
        if brute_force.classify_file(name) == "data" and (
            trigger := brute_force.find_trigger_file(name, files)
        ):
            trigger_values = brute_force.parse_trigger_values(
                files[trigger]["file_bytes"]
            )
            kind = next(
                kind
                for kind in ("DATA", "ADHOC", "RECON")
                if f"_{kind}" in name.upper()
            )
            raw_keys = build_raw_key(name), build_raw_key(trigger)
            expected.append(
                (
                    name,
                    kind,
                    get_mtime(name),
                    trigger,
                    get_mtime(trigger),
                    *trigger_values,
                    *raw_keys,
                    CLOCK,
                )
            )

    landed_df = ingestion.land_paired_files(spark, data_dir)
    assert_same_rows(landed_df.drop("record_id"), expected)
    assert landed_df.select("record_id").distinct().count() == len(expected)


@pytest.mark.parametrize("name", SCAN_JOBS)
def test_scans_return_every_row_with_file_name_and_row_number(spark, data_dir, name):
    definition = brute_force.definitions(data_dir)[name]
    expected = [
        (file_name, row_no, *row)
        for file_name, file in brute_force.list_dataset_files(
            data_dir, definition
        ).items()
        if brute_force.classify_file(file_name) == "data" or not definition["paired"]
        for row_no, row in enumerate(
            brute_force.parse_file(file["file_bytes"], definition), 1
        )
    ]
    rows = SCAN_JOBS[name](spark, data_dir).collect()
    assert_same_rows(
        [[None if value != value else value for value in row] for row in rows], expected
    )


def test_scan_parses_every_trigger_file(spark, data_dir):
    files = brute_force.list_dataset_files(
        data_dir, brute_force.definitions(data_dir)["hub_orders"]
    )
    triggers = (name for name in files if brute_force.classify_file(name) == "trigger")
    expected = [
        (name, *brute_force.parse_trigger_values(files[name]["file_bytes"]))
        for name in triggers
    ]
    assert_same_rows(deliveries.scan_trigger_files(spark, data_dir), expected)


def test_workbook_cells_match_reference_parser(spark, data_dir):
    expected = [
        (file["file_path"], row_no, *cells[:5])
        for file in brute_force.table(data_dir, "drop_files")
        if file["file_path"].endswith(".xlsx") and file["file_bytes"]
        for row_no, cells in brute_force.parse_first_sheet(file["file_bytes"]).items()
        if row_no > 2
    ]
    assert_same_rows(deliveries.read_workbooks(spark, data_dir), expected)


def test_reports_include_newly_ingested_rows(spark, data_dir, tmp_path):
    orders = read_stored_orders(data_dir)
    brute_force.ingest(
        data_dir, brute_force.definitions(data_dir)["hub_orders"], orders
    )
    schema = parquet.read_schema(f"{data_dir}/order_lines.parquet")
    parquet.write_table(
        pa.table(list(map(list, zip(*orders))), schema=schema),
        tmp_path / "loaded.parquet",
    )
    connection = connect_duckdb(data_dir)
    connection.execute(
        f"CREATE OR REPLACE VIEW order_lines AS SELECT * FROM '{tmp_path}/loaded.parquet'"
    )
    assert_same_rows(
        reporting.ingest_then_report(spark, data_dir),
        connection.sql(NEW_SNAPSHOT_VALUES).fetchall(),
    )


def test_extracted_rows_get_new_run_and_record_ids(spark, data_dir):
    snapshots_df = reporting.extract_report_snapshots(spark, data_dir)
    assert_matches_sql(
        snapshots_df.drop("report_run_id", "report_record_id", "inserted_on"),
        NEW_SNAPSHOT_VALUES,
        data_dir,
    )

    rows = snapshots_df.collect()
    existing_rows = brute_force.table(data_dir, "report_rows")
    record_keys = {(row.report_id, row.report_record_id) for row in rows}
    assert (
        len(record_keys) == len(rows) and min(row.report_record_id for row in rows) >= 1
    )
    assert not record_keys & {
        (row["report_id"], row["report_record_id"]) for row in existing_rows
    }
    report_by_run = {row.report_run_id: row.report_id for row in rows}
    assert sorted(report_by_run.values()) == sorted({row.report_id for row in rows})
    assert not report_by_run.keys() & {row["report_run_id"] for row in existing_rows}


def test_new_patients_get_unique_obfuscated_ids(spark, data_dir):
    new_ids_df = identifiers.obfuscate_new_ids(spark, data_dir)
    assert_matches_sql(
        new_ids_df.drop("obfuscated_id"), PATIENTS_WITHOUT_OBFUSCATED_ID, data_dir
    )
    rows = new_ids_df.collect()
    existing_ids = {
        row["obfuscated_id"] for row in brute_force.table(data_dir, "id_crosswalk")
    }
    assert len({row.obfuscated_id for row in rows} - existing_ids) == len(rows)
    assert not any(row.original_id in row.obfuscated_id for row in rows)


def test_approx_feed_profile_is_within_tolerance(spark, data_dir):
    rows = brute_force.table(data_dir, "feed_rows")
    profile = feed_quality.approx_feed_profile(spark, data_dir).collect()
    assert [column.col_name for column in profile] == ORDER_COLUMNS
    for name, row_count, null_count, max_length, approx_distinct in profile:
        values = [
            row[name]
            for row in rows
            if row[name] is not None and row[name] not in brute_force.NULL_TOKENS
        ]
        assert (row_count, null_count, max_length) == (
            len(rows),
            len(rows) - len(values),
            max(map(len, values)),
        )
        assert is_close_count(approx_distinct, len(set(values)))


def test_approx_rule_bounds_are_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for line in brute_force.table(data_dir, "order_lines"):
        if line["sales_amount"] is not None:
            amounts[line["product_category"]].append(line["sales_amount"])
    for category, count, *bounds in feed_quality.approx_rule_bounds(
        spark, data_dir
    ).collect():
        sorted_amounts = sorted(amounts.pop(category))
        assert count == len(sorted_amounts)
        for quantile, bound in zip((0.01, 0.5, 0.99), bounds):
            allowed = [
                v
                for rank, v in enumerate(sorted_amounts, 1)
                if abs(rank - quantile * count) <= 0.001 * count + 1
            ]
            assert bound in allowed
    assert not amounts


def test_approx_patient_reach_is_within_tolerance(spark, data_dir):
    exact_sql = f"WITH {TIMED_LINES_CTE}" + " UNION ALL ".join(
        f"""SELECT '{unit}', date_trunc('{unit}', order_time)::DATE, region, count(*), count(DISTINCT patient_id)
            FROM timed WHERE patient_id IS NOT NULL GROUP BY ALL"""
        for unit in ("month", "quarter", "year")
    )
    expected = {
        row[:4]: row[4] for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in monitoring.approx_patient_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    assert all(is_close_count(estimates[group], expected[group]) for group in expected)


def test_forecast_beats_mean_baseline_on_held_out_days(spark, data_dir):
    assert relative_forecast_error(spark, data_dir) < 1


def test_forecast_halves_mean_baseline_error_on_large_dataset(spark, large_data_dir):
    assert relative_forecast_error(spark, large_data_dir) <= 0.5


def relative_forecast_error(spark, data_dir):
    daily_sql = f"WITH {TIMED_LINES_CTE} SELECT region, order_time::DATE, count(*) FROM timed WHERE region NOTNULL GROUP BY ALL"
    counts = {
        (region, day): count
        for region, day, count in connect_duckdb(data_dir).sql(daily_sql).fetchall()
    }
    means = defaultdict(float)
    for (region, day), count in counts.items():
        if "2023-04-01" <= str(day) <= "2024-05-31":
            means[region] += count / 427

    forecast = monitoring.forecast_daily_volume(spark, data_dir).collect()
    assert len({row[:2] for row in forecast}) == len(forecast) == 30 * len(means)
    assert all(
        row.actual_lines == counts.get(row[:2], 0) and row.expected_lines >= 0
        for row in forecast
    )
    squared_error = sum(
        (row.actual_lines - row.expected_lines) ** 2 for row in forecast
    )
    return squared_error / sum(
        (row.actual_lines - means[row.region]) ** 2 for row in forecast
    )


def test_expected_amounts_are_accurate_on_unseen_rows(spark, data_dir):
    known_product_sql = f"""
        WITH {VALIDATED_FEED_CTES}
        SELECT file_name, row_no, product_code IN (
            SELECT product_code FROM order_lines WHERE sales_amount > 0 AND quantity > 0 GROUP BY 1 HAVING count(*) >= 5
        ) FROM clean
    """
    is_known_product = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).sql(known_product_sql).fetchall()
    }
    scored = feed_quality.learn_expected_amounts(spark, data_dir).collect()
    assert sorted(row[:2] for row in scored) == sorted(is_known_product)

    ratios = {row[:2]: row.expected_amount / float(row.sales_amount) for row in scored}
    assert all(0 < ratio < float("inf") for ratio in ratios.values())
    assert all(row.suspect == (not 0.2 <= ratios[row[:2]] <= 5) for row in scored)
    within_tolerance = [
        abs(ratio - 1) <= 0.2
        for row_key, ratio in ratios.items()
        if is_known_product[row_key]
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)
