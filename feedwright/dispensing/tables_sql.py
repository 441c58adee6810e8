"""Shared SQL fragments and CTEs for the DuckDB equivalents of this package's jobs."""

CLOCK = "TIMESTAMP '2024-07-01 08:15:00'"
NULL_TOKENS = "('None', 'nan', 'NaN', 'nat', 'NaT', '')"
FIELDS = (
    "line_id, order_id, line_no, patient_id, referral_id, rx_number, region, product_category, product_code, "
    "quantity, sales_amount, order_date, line_status, is_refill, note"
)
FIELD_NAMES = FIELDS.split(", ")
INTEGER_FIELDS = ("line_id", "order_id", "line_no", "patient_id", "referral_id")
REPORT_VALUE_COLUMNS = (
    "region, product_category, total_sales, total_orders, region_rank"
)


def parse_timestamp_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y%m%d%H%M%S')"
    return f"CASE WHEN length({text}) = 14 AND strftime({parsed}, '%Y%m%d%H%M%S') = {text} THEN {parsed} END"


def number(text: str) -> str:
    pattern = r"(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}) AS BIGINT) END"


def boolean(text: str) -> str:
    return f"""CASE WHEN lower(trim({text})) IN ('true', 't', 'yes', 'y', '1') THEN true
                    WHEN lower(trim({text})) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def present(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {NULL_TOKENS} THEN {text} END"


def cast_field_sql(name: str) -> str:
    """Return a SQL expression that casts a feed field to its declared type."""
    if name in INTEGER_FIELDS:
        return parse_integer_sql(name)
    return {"quantity": number, "sales_amount": number, "is_refill": boolean}.get(
        name, present
    )(name)


def format_fields(template: str, names: list[str] = FIELD_NAMES) -> str:
    return ", ".join(
        template.replace("{name}", name).replace("{typed}", cast_field_sql(name))
        for name in names
    )


# Data quality checks for the order feeds: (column, rule, pass condition, failure reason).
ORDER_CHECKS = (
    ("line_id", "not_null", "line_id IS NOT NULL", "is NULL"),
    (
        "product_code",
        "match_regex",
        "regexp_matches(product_code, '[0-9]{11}')",
        "has values that do not match regex: [0-9]{11}",
    ),
    (
        "quantity",
        "is_numeric",
        f"{number('quantity')} IS NOT NULL",
        "has non-numeric values",
    ),
    (
        "quantity",
        "value_between",
        f"{number('quantity')} BETWEEN 1 AND 360",
        "has values outside the range [1, 360]",
    ),
    (
        "sales_amount",
        "greater_than",
        f"{number('sales_amount')} > 0",
        "has values less than or equal to 0",
    ),
    (
        "sales_amount",
        "less_than",
        f"{number('sales_amount')} < 100000",
        "has values greater than or equal to 100000",
    ),
    (
        "order_date",
        "match_regex",
        "regexp_matches(order_date, '^[0-9]{14}$')",
        "has values that do not match regex: ^[0-9]{14}$",
    ),
)
_TYPES = {
    **dict.fromkeys(INTEGER_FIELDS, "int"),
    "quantity": "float",
    "sales_amount": "float",
    "is_refill": "bool",
}
_RULE_FAILURE_EXPRS = ", ".join(
    f"CASE WHEN ({condition}) IS NOT TRUE THEN '{name} {reason}' END"
    for name, _, condition, reason in ORDER_CHECKS
)
_TYPE_FAILURE_EXPRS = ", ".join(
    f"CASE WHEN {present(name)} IS NOT NULL AND {cast_field_sql(name)} IS NULL THEN '{name} is not {data_type}' END"
    for name, data_type in _TYPES.items()
)

VALIDATED_FEED_CTES = f"""
feed AS (SELECT file_name, modified_at, row_no, {format_fields("nullif({name}, '') AS {name}")} FROM feed_rows),
faults AS (
    SELECT *,
           list_filter([{_RULE_FAILURE_EXPRS}], lambda reason: reason IS NOT NULL) AS broken_rules,
           list_filter([{_TYPE_FAILURE_EXPRS}], lambda reason: reason IS NOT NULL) AS wrong_types
    FROM (SELECT file_name, modified_at, max(row_no) AS row_no, count(*) AS copies, {FIELDS} FROM feed GROUP BY ALL)
),
judged AS (SELECT *, if(len(broken_rules) > 0, broken_rules, wrong_types) AS failed_checks FROM faults),
clean AS (
    SELECT * EXCLUDE (cents) REPLACE (cents AS sales_amount)
    FROM (
        SELECT file_name, modified_at, row_no, TRY_CAST(trim(sales_amount) AS DECIMAL(18, 2)) AS cents,
               {format_fields("{typed} AS {name}")}
        FROM judged WHERE len(failed_checks) = 0
    )
)"""

TIMED_LINES_CTE = f"""
timed AS (SELECT *, {parse_timestamp_sql("order_date")} AS order_time FROM order_lines WHERE order_time IS NOT NULL)
"""

DATASET_LEDGERS_CTE = """
entries AS (
    SELECT d.dataset, l.* FROM file_ledger l JOIN dataset_defs d
    ON lower(l.provider) = lower(d.provider) AND lower(l.target_schema) = lower(d.target_schema)
    AND lower(l.target_table) = lower(d.target_table)
)"""

DATASET_FILES_CTES = """
below_source AS (
    SELECT d.* EXCLUDE (column_defs), f.*, substr(file_path, length(source_path) + 1) AS file_name,
           concat_ws('/', provider, source_kind, target_schema, target_table) AS prefix
    FROM dataset_defs d JOIN drop_files f ON starts_with(file_path, source_path) AND NOT ends_with(file_path, '/')
    WHERE enabled
),
files AS (
    SELECT *, split_part(file_name, '.', 1) AS stem,
           prefix || strftime(modified_at, '/%Y/%-m/%-d/') || file_name AS raw_key,
           CASE WHEN NOT regexp_matches(lower(file_name), '_data|_adhoc|_recon') THEN 'other'
                WHEN contains(lower(file_name), '.trg') THEN 'trigger'
                WHEN contains(lower(file_name), '.dat') THEN 'data' ELSE 'other' END AS file_role
    FROM below_source
    WHERE source_kind = 'S3' OR (contains(file_name, file_prefix) AND NOT contains(file_name, '/'))
),
first_triggers AS (
    SELECT * FROM files WHERE file_role = 'trigger'
    QUALIFY row_number() OVER (PARTITION BY dataset, stem ORDER BY file_name) = 1
)"""
