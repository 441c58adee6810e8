"""A naive, row-by-row reference implementation of ingestion, used to verify the output of the Spark jobs."""

import csv
import gzip
import io
import re
import tarfile
import zipfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple
from xml.dom import minidom

from pyarrow import parquet

from feedwright.dispensing.tables import CLOCK

NULL_TOKENS = {"None", "nan", "NaN", "nat", "NaT", ""}
BOOLEAN_TOKENS = dict.fromkeys("true t yes y 1".split(), True) | dict.fromkeys(
    "false f no n 0".split(), False
)


class ValidationResult(NamedTuple):
    rows_read: int
    clean: list[tuple]
    quarantined: int


def table(data_dir, name):
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def definitions(data_dir, name="dataset_defs"):
    return {row["dataset"]: row for row in table(data_dir, name)}


def list_dataset_files(data_dir, definition, drop_table="drop_files"):
    files = {}
    for file in table(data_dir, drop_table):
        name = file["file_path"].removeprefix(definition["source_path"])
        if name in (file["file_path"], "") or name.endswith("/"):
            continue
        if definition["source_kind"] == "S3" or (
            "/" not in name and definition["file_prefix"] in name
        ):
            files[name] = file
    return files


def classify_file(name):
    if re.search("_data|_adhoc|_recon", name.lower()):
        return (
            "trigger"
            if ".trg" in name.lower()
            else "data" if ".dat" in name.lower() else None
        )


def find_trigger_file(name, files):
    triggers = (
        candidate
        for candidate in files
        if classify_file(candidate) == "trigger"
        and candidate.split(".")[0] == name.split(".")[0]
    )
    return min(triggers, default=None)


def parse_trigger_values(content):
    values = next(
        csv.DictReader(io.StringIO(content.decode("utf-8-sig")), delimiter="|"), {}
    )
    raw_timestamps = (
        values.get(f"Extract_{boundary}_DateTime") or ""
        for boundary in ("Begin", "End")
    )
    extract_window = (
        datetime.strptime(text, "%Y%m%d%H%M%S") if text.isdigit() else None
        for text in raw_timestamps
    )
    return integer(values.get("Run_Number") or ""), *extract_window


def get_ledger_entries(data_dir, definition):
    key_columns = ("provider", "target_schema", "target_table")
    entries = table(data_dir, "file_ledger")
    return [
        entry
        for entry in entries
        if all(entry[name].lower() == definition[name].lower() for name in key_columns)
    ]


def ingest(data_dir, definition, target):
    """Load the dataset's pending files into the list ``target``, and return each file's validation result."""
    files = list_dataset_files(data_dir, definition)
    pending = []
    loaded_entries = [
        entry for entry in get_ledger_entries(data_dir, definition) if entry["loaded"]
    ]
    for name, file in files.items():
        modified_at = file["modified_at"].replace(microsecond=0)
        run_number = None
        loaded_mtimes = [
            entry["file_modified_at"]
            for entry in loaded_entries
            if entry["file_name"] == name
        ]
        if modified_at in loaded_mtimes or (
            loaded_mtimes and definition["source_kind"] == "SFTP"
        ):
            continue
        if definition["paired"]:
            if classify_file(name) != "data" or not (
                trigger := find_trigger_file(name, files)
            ):
                continue
            run_number = parse_trigger_values(files[trigger]["file_bytes"])[0]
        pending.append((modified_at, run_number is None, run_number or 0, name))

    results = []
    for *_, name in sorted(pending) if definition["enabled"] else ():
        results.append(result := validate_file(files[name]["file_bytes"], definition))
        is_refresh = (
            definition["paired"]
            and name.split(".")[0].lower().split("_")[-2] == "adhoc"
        )
        column_names = [column["col_name"] for column in definition["column_defs"]]
        key_indexes = [
            column_names.index(part.strip())
            for part in definition["primary_key"].split(",")
        ]
        if result.rows_read:
            load_file(
                target,
                result.clean,
                name,
                "replace" if is_refresh else definition["load_mode"],
                key_indexes,
            )
    return results


def load_file(target, rows, file_name, mode, key, clock=CLOCK):
    """Load ``rows`` into ``target``, where each row holds the file's values followed by the four audit columns."""
    insert_audit = (clock, file_name, None, None)
    if mode == "replace":
        target.clear()
    if mode != "upsert":
        target.extend(row + insert_audit for row in rows)
        return
    latest_by_key = {tuple(row[index] for index in key): row for row in rows}
    latest_by_key.pop((None,), None)
    unmatched = dict(latest_by_key)
    for position, existing_row in enumerate(target):
        if (row_key := tuple(existing_row[index] for index in key)) in latest_by_key:
            target[position] = (
                latest_by_key[row_key] + existing_row[-4:-2] + (clock, "SYSTEM")
            )
            unmatched.pop(row_key, None)
    target.extend(row + insert_audit for row in unmatched.values())
    target.extend(
        row + insert_audit for row in rows if len(key) == 1 and row[key[0]] is None
    )


def validate_file(content, definition):
    columns = definition["column_defs"]
    rows = parse_file(content, definition)
    rows_to_validate = (
        reversed(dict.fromkeys(reversed(rows)))
        if any(column["checks"] for column in columns)
        else rows
    )
    valid_rows, quarantined_count = [], 0
    for row in rows_to_validate:
        cells = list(zip(columns, row))
        typed_row = tuple(convert_value(column, value) for column, value in cells)
        has_valid_types = all(
            typed is not None or raw is None or raw in NULL_TOKENS
            for raw, typed in zip(row, typed_row)
        )
        if has_valid_types and all(
            passes(rule, value) for column, value in cells for rule in column["checks"]
        ):
            valid_rows.append(typed_row)
        else:
            quarantined_count += 1
    return ValidationResult(len(rows), valid_rows, quarantined_count)


def parse_file(content, definition):
    column_names = [column["col_name"] for column in definition["column_defs"]]
    file_type = definition["file_type"]
    if not content:
        return []
    if file_type == "parquet":
        records = parquet.read_table(io.BytesIO(content)).to_pylist()
        return [
            tuple(
                row[name] if row[name] == row[name] else None for name in column_names
            )
            for row in records
        ]
    if file_type == "xlsx":
        rows = [
            cells
            for row_number, cells in parse_first_sheet(content).items()
            if row_number > definition["skip_rows"]
        ]
    elif file_type == "tar":
        archive = tarfile.open(fileobj=io.BytesIO(content))
        pattern = rf"(.*/)?{definition['member_prefix']}[^/]*\.csv"
        members = [
            archive.extractfile(m).read()
            for m in archive
            if m.isfile() and re.fullmatch(pattern, m.name)
        ]
        rows = [
            row for member in members for row in parse_delimited(member, definition)
        ]
    else:
        rows = parse_delimited(
            gzip.decompress(content) if file_type == "csv_gz" else content, definition
        )
    return [
        tuple(
            value or None
            for value in (row + [None] * len(column_names))[: len(column_names)]
        )
        for row in rows
    ]


def parse_delimited(content, definition):
    lines = io.StringIO(content.decode("utf-8-sig"), newline="").readlines()[
        definition["skip_rows"] :
    ]
    escape_char = definition["escape_char"]
    dialect = (
        {} if escape_char == '"' else {"escapechar": escape_char, "doublequote": False}
    )
    return [
        row
        for row in csv.reader(lines, delimiter=definition["field_sep"], **dialect)
        if row
    ]


def parse_first_sheet(content):
    """Map row number to the text of columns A to Z, for each row of the first sheet that has at least one cell."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(
        "xl/"
        + parts_by_id[
            find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        ],
        "c",
    ):
        address = cell.getAttribute("r")
        value = get_text(cell, "v") + get_text(cell, "t")
        cells = rows.setdefault(int(address[1:]), [None] * 26)
        cells[ord(address[0]) - ord("A")] = (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        ) or None
    return rows


def integer(text):
    digits = text.strip(" ")
    if re.fullmatch("[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63:
        return int(digits)


def number(value):
    text = str(value).strip(" ")
    try:
        return (
            float(text)
            if re.fullmatch("[-+.0-9a-zA-Z]+", text) and "nan" not in text.lower()
            else None
        )
    except ValueError:
        return None


def convert_value(column, value):
    if not isinstance(value, str):
        return value
    if value in NULL_TOKENS:
        return None
    if column["col_name"] == "sales_amount" and abs(number(value) or 1e99) < 1e15:
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    converters = {
        "int": integer,
        "float": number,
        "bool": lambda text: BOOLEAN_TOKENS.get(text.strip(" ").lower()),
    }
    return converters.get(column["data_type"], str)(value)


def passes(rule, value):
    if value is None:
        return False
    if rule["rule_name"] in ("not_null", "match_regex"):
        return bool(re.search(rule["regex"] or "", str(value)))
    if (numeric_value := number(value)) is None:
        return False
    min_value = float(rule["min_value"] or "nan")
    max_value = float(rule["max_value"] or "nan")
    results_by_rule = {
        "value_between": min_value <= numeric_value <= max_value,
        "greater_than": numeric_value > min_value,
        "less_than": numeric_value < max_value,
    }
    return results_by_rule.get(rule["rule_name"], True)
