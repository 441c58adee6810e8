"""End-to-end CLI tests for the bundled examples, from drop folder ingestion to the correction file."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from feedwright.cli import main
from feedwright.definitions.documents import load_report
from tests import brute_force
from tests.support import to_multiset, frame

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
DATASET_PATH = str(EXAMPLES_DIR / "datasets/store_orders.yaml")
REPORT_PATH = str(EXAMPLES_DIR / "reports/top_regions/report.yaml")
ACTIONS_SCHEMA = """
    action_id bigint, action_kind string, user_name string, acted_at timestamp_ntz, report_run_id string,
    report_id bigint, file_name string, submitted_on timestamp_ntz, report_record_id bigint,
    region string, total_sales decimal(28,2), categories bigint, place int
"""


def test_ingest_report_and_correct_end_to_end(spark, lake, tmp_path, capsys):
    outbound_dir = tmp_path / "drop/stores/outbound"
    outbound_dir.mkdir(parents=True)
    (outbound_dir / "ORDERS_DATA_20240301000000.trg").write_text("Run_Number\n1\n")
    (outbound_dir / "ORDERS_DATA_20240301000000.dat").write_text(
        "header\n1|North|Tea|10.50|20240210120000\n2|South, Far|Tea|99|20240229235959\n"
        "3|North|Tea|-1|20240210120000\n4|North|Tea|5|20240301000000\n"
    )
    common_args = ["--lake", lake.root, "--clock", "2024-03-01T08:00"]
    archive_dir = Path(lake.exports, "head_office/top_regions")

    main(
        [
            "ingest",
            DATASET_PATH,
            *common_args,
            "--drop",
            str(tmp_path / "drop"),
            "--output",
            str(tmp_path / "summary"),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "summary"))) == to_multiset(
        [("store_orders", 1, 0, 4, 3, 1, 3)]
    )
    main(["backlog", DATASET_PATH, *common_args])
    assert "store_orders" in capsys.readouterr().out
    main(["quarantine", DATASET_PATH, *common_args])
    assert (
        "sales_amount has values outside the range [0, 100000]"
        in capsys.readouterr().out
    )

    main(["report", REPORT_PATH, *common_args, "--hold"])
    header = b"region,total_sales,categories,place\r\n"
    records = b'"South, Far",99.00,1,1\r\nNorth,10.50,1,2\r\n'
    assert (archive_dir / "top_regions_202402.csv").read_bytes() == header + records
    assert brute_force.parse_first_sheet(
        (archive_dir / "top_regions_202402.xlsx").read_bytes()
    )[3][:4] == ["North", "10.50", "1", "2"]
    outbox = lake.table("reporting", "outbox")
    assert outbox.read().isEmpty()
    main(["submit", REPORT_PATH, *common_args])
    assert to_multiset(outbox.read(), "file_key") == to_multiset(
        [("head_office/top_regions/top_regions_202402.csv",)]
    )

    noon = datetime(2024, 3, 1, 12)
    request_fields = (
        "fix-1",
        load_report(REPORT_PATH).report_id,
        "top_regions_202402.csv",
        noon,
        2,
    )
    actions = [
        (1, "correct", "Ana", noon, *request_fields, "North", Decimal("11.00"), 1, 2),
        (2, "approve", "Bo", noon, *request_fields, None, None, None, None),
    ]
    frame(spark, ACTIONS_SCHEMA, actions).write.parquet(str(tmp_path / "actions"))
    main(["correct", REPORT_PATH, *common_args, "--actions", str(tmp_path / "actions")])
    assert (
        archive_dir / "top_regions_202402_V1.csv"
    ).read_bytes() == header + b"North,11.00,1,2\r\n"

    main(["report", REPORT_PATH, *common_args, "--restatement"])
    assert (
        (archive_dir / "top_regions_202402_RESTATE.csv")
        .read_bytes()
        .endswith(b"1,1\r\nNorth,11.00,1,2\r\n")
    )
    main(
        [
            "report",
            REPORT_PATH,
            *common_args,
            "--direct",
            "--start",
            "2024-03-01",
            "--end",
            "2024-03-02",
        ]
    )
    assert (
        archive_dir / "top_regions_202403.csv"
    ).read_bytes() == header.upper() + b"North,5.00,1,1\r\n"


def test_job_command_runs_builtin_job(spark, small_data_dir, capsys):
    main(["job", "reporting.top_regions_report", small_data_dir])
    assert "region_rank" in capsys.readouterr().out
