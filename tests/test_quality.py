"""Tests for data quality rules, type casting, hooks and dataset definitions."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Check, Field, FileFormat
from feedwright.operators import cleaning, quality
from feedwright.operators.hooks import Split
from tests import brute_force
from tests.support import to_multiset, dataset, frame

TEXT_ROWS_SCHEMA = "file_name string, row_no bigint, id string, qty string, code string"
DATASET_WITH_CHECKS = dataset(
    Field("id", "int", (Check("not_null"),)),
    Field("qty", "float", (Check("is_numeric"), Check("value_between", 1, 10))),
    Field("code", "string", (Check("match_regex", regex="[A-Z]{2}"),)),
)


def make_single_file_df(spark, *rows):
    return frame(
        spark,
        TEXT_ROWS_SCHEMA,
        [("a", row_no, *row) for row_no, row in enumerate(rows, 1)],
    )


def test_all_failed_checks_are_reported_in_order(spark):
    df = make_single_file_df(
        spark,
        ("1", "1", "AB"),
        ("2", "1e1", "xABx"),
        ("1", "1", "AB"),
        ("None", "2", "AB"),
        ("3", "11", "AB"),
        ("x", "NaN", "ab"),
        ("", None, ""),
        ("9223372036854775808", "1", "AB"),
    )
    validated_df = quality.validate_rows(df, DATASET_WITH_CHECKS)
    expected_valid = [
        ("a", 3, 1, 1.0, "AB"),
        ("a", 2, 2, 10.0, "xABx"),
        ("a", 4, None, 2.0, "AB"),
    ]
    assert to_multiset(
        quality.get_valid_rows(validated_df, DATASET_WITH_CHECKS)
    ) == to_multiset(expected_valid)

    not_numeric = "qty has non-numeric values"
    out_of_range = "qty has values outside the range [1, 10]"
    regex_mismatch = "code has values that do not match regex: [A-Z]{2}"
    assert to_multiset(
        quality.get_quarantined_rows(validated_df), "id", "qty", "failed_checks"
    ) == to_multiset(
        [
            ("3", "11", [out_of_range]),
            ("x", "NaN", [not_numeric, out_of_range, regex_mismatch]),
            (None, None, ["id is NULL", not_numeric, out_of_range, regex_mismatch]),
            ("9223372036854775808", "1", ["id is not int"]),
        ]
    )


def test_deduplicates_per_file_only_when_checks_are_defined(spark):
    df = frame(
        spark,
        TEXT_ROWS_SCHEMA,
        [("a", 1, "1", "1", "AB"), ("a", 2, "1", "1", "AB"), ("b", 1, "1", "1", "AB")],
    )
    dataset_without_checks = dataset(Field("id"), Field("qty"), Field("code"))
    assert to_multiset(
        quality.count_validation_results(
            quality.validate_rows(df, dataset_without_checks)
        )
    ) == to_multiset([("a", 2, 2, 0), ("b", 1, 1, 0)])
    assert to_multiset(
        quality.count_validation_results(quality.validate_rows(df, DATASET_WITH_CHECKS))
    ) == to_multiset([("a", 2, 1, 0), ("b", 1, 1, 0)])


def test_parquet_rows_keep_types_and_empty_strings_until_validated(spark):
    fields = Field("id", "float"), Field("code", "int", (Check("not_null"),))
    parquet_dataset = dataset(*fields, file_format=FileFormat("parquet"))
    values = [(float("nan"), ""), (None, ""), (None, "None"), (None, None), (1.0, "x")]
    rows = [("a", row_no, *row) for row_no, row in enumerate(values, 1)]
    validated_df = quality.validate_rows(
        frame(spark, "file_name string, row_no bigint, id double, code string", rows),
        parquet_dataset,
    )
    assert to_multiset(
        quality.get_valid_rows(validated_df, parquet_dataset)
    ) == to_multiset([("a", 2, None, None), ("a", 3, None, None), ("a", 5, 1, "x")])


CELL_STRATEGY = st.sampled_from(
    [
        "",
        " ",
        "None",
        "NULL",
        "nan",
        "0",
        "1",
        " 7 ",
        "+5",
        "-1",
        "10",
        "2.5",
        "1e1",
        "inf",
        "y",
        "NO",
    ]
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(CELL_STRATEGY, CELL_STRATEGY, CELL_STRATEGY),
        min_size=150,
        max_size=300,
    )
)
def test_validation_matches_brute_force_reference(spark, rows):
    def make_rule(name, min_value=None, high=None):
        return {
            "rule_name": name,
            "min_value": min_value,
            "max_value": high,
            "regex": None,
        }

    read_options = {
        "file_type": "csv",
        "field_sep": ",",
        "escape_char": '"',
        "skip_rows": 0,
    }
    column_defs = [
        {"col_name": "id", "data_type": "int", "checks": [make_rule("not_null")]},
        {
            "col_name": "qty",
            "data_type": "float",
            "checks": [
                make_rule("greater_than", "0"),
                make_rule("less_than", high="10"),
            ],
        },
        {"col_name": "code", "data_type": "bool", "checks": []},
    ]
    expected = brute_force.validate_file(
        "\n".join(map(",".join, rows)).encode(),
        {**read_options, "column_defs": column_defs},
    )
    dataset_def = dataset(*map(Field.from_dict, column_defs))
    validated_df = quality.validate_rows(make_single_file_df(spark, *rows), dataset_def)
    assert to_multiset(
        quality.get_valid_rows(validated_df, dataset_def), "id", "qty", "code"
    ) == to_multiset(expected.clean)
    assert quality.get_quarantined_rows(validated_df).count() == expected.quarantined


def test_casts_decimals_and_formatted_dates_and_timestamps(spark):
    dataset_def = dataset(
        Field("id", "date", time_format="dd/MM/yyyy"),
        Field("qty", "float", stored_as="decimal(6,2)"),
        Field("code", "timestamp", time_format="yyyyMMddHHmm"),
    )
    df = make_single_file_df(
        spark, ("29/02/2024", "1.005", "202403100230"), ("30/02/2024", "inf", "NaT")
    )
    validated_df = quality.validate_rows(df, dataset_def)
    expected = (date(2024, 2, 29), Decimal("1.01"), datetime(2024, 3, 10, 2, 30))
    assert to_multiset(
        quality.get_valid_rows(validated_df, dataset_def), "id", "qty", "code"
    ) == to_multiset([expected])
    assert quality.get_quarantined_rows(validated_df).first().failed_checks == [
        "id is not date",
        "qty is not float",
    ]


def test_quality_hook_overrides_rules_but_not_type_checks(spark):
    def require_code(df):
        return Split(
            passed=df.where(F.col("code").isNotNull()),
            failed=df.where(F.col("code").isNull()),
        )

    df = make_single_file_df(
        spark, (None, "99", "x"), (None, "99", "x"), ("1", "1", ""), ("one", "1", "x")
    )
    validated_df = quality.validate_rows(
        df, replace(DATASET_WITH_CHECKS, quality_hook=require_code)
    )
    assert to_multiset(
        validated_df, "row_no", "passed", "failed_checks"
    ) == to_multiset(
        [
            (1, True, None),
            (2, True, None),
            (3, False, [quality.HOOK_REASON]),
            (4, False, ["id is not int"]),
        ]
    )


def test_transform_hooks_receive_valid_rows_per_file(spark):
    first_file_rows = [
        ("a", 1, "1", "1", "AB"),
        ("a", 2, "2", "3", "AB"),
        ("a", 3, "3", "99", "AB"),
    ]
    df = frame(spark, TEXT_ROWS_SCHEMA, [*first_file_rows, ("b", 1, "1", "5", "AB")])

    def compute_shares(file_rows):
        return file_rows.with_totals(total=F.sum("qty")).select(
            "id", (F.col("qty") / F.col("total")).alias("share")
        )

    def compute_shares_with_pandas(file_rows):
        def divide_by_total(pdf):
            return pdf.assign(share=pdf.qty / pdf.total)[["id", "share"]]

        return file_rows.with_totals(total=F.sum("qty")).map_pandas(
            divide_by_total, "id bigint, share double"
        )

    validated_df = quality.validate_rows(df, DATASET_WITH_CHECKS)
    for hook in (compute_shares, compute_shares_with_pandas):
        result_df = quality.get_valid_rows(
            validated_df, replace(DATASET_WITH_CHECKS, transform_hook=hook)
        )
        assert to_multiset(result_df) == to_multiset(
            [("a", 1, 1, 0.25), ("a", 2, 2, 0.75), ("b", 1, 1, 1.0)]
        )
    with pytest.raises(ValueError, match="lost row_no"):
        quality.get_valid_rows(
            validated_df,
            replace(
                DATASET_WITH_CHECKS,
                transform_hook=lambda file_rows: file_rows.drop("row_no"),
            ),
        )


@pytest.mark.parametrize(
    ("define", "message"),
    [
        (lambda: Check("is_pretty"), "Unknown rule"),
        (lambda: Check("value_between", min_value=1), "needs max_value"),
        (lambda: Check("greater_than", min_value="low"), "low"),
        (lambda: Field("id", "money"), "Unknown data type"),
        (lambda: dataset(load_mode="merge"), "Unknown load mode"),
        (lambda: dataset(load_mode="upsert", primary_key=" , "), "needs a key"),
        (lambda: dataset(Field("id"), Field("ID")), "differ in more than case"),
        (lambda: dataset(Field("Updated_By")), "reserved"),
    ],
)
def test_invalid_definitions_are_rejected(define, message):
    with pytest.raises(ValueError, match=message):
        define()


def test_drop_and_rename_columns(spark):
    df = frame(spark, "region string, VENDOR_id int, run string", [])
    assert cleaning.drop_columns(df, ["RUN"], ["vendor_"]).columns == ["region"]
    with pytest.raises(ValueError, match="empty prefix"):
        cleaning.drop_columns(df, prefixes=["vendor_", ""])
    with pytest.raises(ValueError, match="more than case"):
        cleaning.rename_columns(df, lambda name: name[0])
