"""Generate small business tables with dirty data. All names, IDs and malformed values are synthetic.

Values are drawn from narrow ranges so that keys, timestamps and file names collide frequently.
"""

import csv
import gzip
import io
import random
import shutil
import tarfile
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from feedwright.dispensing.tables import ORDER_COLUMNS, SCHEMAS
from feedwright.functions.periods import FREQUENCIES, WEEKDAYS
from feedwright.storage.tables import as_schema
from tests import brute_force

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    "NULL",
    "nan",
    "a,b|c;d",
    '"q"',
    "two\r\nlines",
    "é📦",
    "<&>",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaT",
    "NaN",
    "-inf",
    "1d",
    " 5 ",
    "+2",
    "1.005",
    "1e2",
    "0",
    "9223372036854775808",
    "Y",
]
EDGE_CASE_DATES = [
    None,
    "20240630235960",
    "20230229120000",
    "20240310023000",
    "2024-05-01 10:00:00",
    "20240501",
]
REGIONS = ["North", "north", "North ", "Tarn's Reach", "Isles, Outer", "South", None]
PRICES = {f"{number:011d}": Decimal(3**number) for number in range(6)}
MANUFACTURERS = ["Quillovex", "Thornovex", "A/B Ltd"]
TIMESTAMPS = [
    datetime(2024, 6, day, hour, minute)
    for day in (9, 10)
    for hour in (0, 1)
    for minute in (0, 30)
]
MONTH_BOUNDS = [
    (datetime(2024, month, 1), datetime(2024, month + 1, 1) - timedelta(microseconds=1))
    for month in (5, 6)
]
FILE_NAMES = ["sales.csv", "sales_V9.csv", "a.b.xlsx", "plain"]
RUN_IDS = [f"run{number}" for number in range(30)]


def build_tables(output_dir, definitions_file, seed=0):
    """Write all tables to ``output_dir``. The dataset definitions are copied; all other tables are generated."""
    shutil.copyfile(definitions_file, output_dir / "dataset_defs.parquet")
    tables = _TableBuilder(seed).tables(brute_force.definitions(output_dir))
    for name, rows in tables.items():
        schema = to_arrow_schema(as_schema(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        parquet.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def make_archive(members, mode="w"):
    with tarfile.open(fileobj=(buffer := io.BytesIO()), mode=mode) as archive:
        for name, data in members.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()


def make_zip(members):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_parquet_file(columns, **options):
    parquet.write_table(pa.table(columns), buffer := io.BytesIO(), **options)
    return buffer.getvalue()


def make_workbook(rows):
    def render_cells(row_number, row):
        texts = (
            (letter, escape(text, {"\r": "&#13;"}))
            for letter, text in zip("ABCDEFG", row)
            if text is not None
        )
        return "".join(
            f'<c r="{letter}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'
            for letter, text in texts
        )

    sheet = "".join(
        f'<row r="{number}">{render_cells(number, row)}</row>'
        for number, row in enumerate(rows, 1)
    )
    return make_zip(
        {
            "xl/workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": '<all><Relationship Id="a" Type="x/worksheet" Target="one.xml"/></all>',
            "xl/one.xml": f"<worksheet><sheetData>{sheet}</sheetData></worksheet>",
        }
    )


class _TableBuilder(random.Random):
    def tables(self, definitions):
        orders = [self.order_line(day) for day in self.order_days()]
        branch_files = {
            self.feed_stem(number) + ".dat": self.choice(TIMESTAMPS)
            for number in range(12)
        }
        dataset_files = {
            name: self.file_names(definition)
            for name, definition in definitions.items()
        }
        dataset_files["branch_orders"] = {}
        reports = [self.report(number) for number in range(8)]
        requests = [
            self.request(run_id, self.choice(reports[:3])) for run_id in RUN_IDS[5:]
        ]
        return {
            "order_lines": orders + orders[-30:],
            "feed_rows": [
                (name, row_number, modified_at, *row)
                for name, modified_at in list(branch_files.items())[2:]
                for row_number, row in enumerate(
                    self.text_rows(definitions["branch_orders"], 60), 1
                )
            ],
            "drop_files": [("depot/stock/0/", TIMESTAMPS[0], 0, b"")]
            + [
                self.drop_file(definitions[dataset], *file)
                for dataset in dataset_files
                for file in dataset_files[dataset].items()
            ],
            "file_ledger": [
                self.ledger_entry(definitions[dataset], *file)
                for dataset, files in (
                    dataset_files | {"branch_orders": branch_files}
                ).items()
                for file in self.choices(
                    list(files.items()), k=20 if dataset == "branch_orders" else 5
                )
            ],
            "report_defs": reports,
            "report_rows": [
                row for report_id in range(3) for row in self.report_rows(report_id)
            ],
            "export_log": [self.export(self.choice(reports[:3])) for _ in range(70)],
            "approval_requests": requests,
            "review_actions": [
                row for action_id in range(80) for row in self.action(action_id)
            ],
            "id_crosswalk": [self.crosswalk_row() for _ in range(150)],
            "product_codes": [
                (self.maybe(MANUFACTURERS), self.maybe(PRICES), state)
                for state in ["stored"] * 14 + ["add", "remove"] * 5
            ],
        }

    def maybe(self, values):
        return self.choice([None, *values])

    def mostly(self, value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.04 else value

    def order_days(self):
        days = (datetime(2023, 4, 1) + timedelta(days=offset) for offset in range(457))
        return [
            day
            for offset, day in enumerate(days)
            for _ in range(offset // 50 if day.weekday() < 5 else 1)
        ]

    def order_line(self, day):
        product_code = self.choice(list(PRICES))
        quantity = self.choice([1, 2, 30])
        return (
            *(self.maybe(range(cardinality)) for cardinality in (900, 40, 2, 20, 2)),
            self.maybe(["007"]),
            self.choice(REGIONS),
            self.maybe(["Tea", "Oil"]),
            self.mostly(product_code, [None, "7", "99999999999"]),
            self.mostly(float(quantity), [None]),
            self.mostly(
                PRICES[product_code] * quantity,
                [None, Decimal(-5), Decimal("99999.99")],
            ),
            self.mostly(
                f"{day + timedelta(hours=self.randrange(24)):%Y%m%d%H%M%S}",
                EDGE_CASE_DATES,
            ),
            self.maybe(["OPEN", "ON_HOLD", "CANCELLED", "open"]),
            self.maybe([True, False]),
            self.choice(EDGE_CASE_TEXTS),
            day,
            self.choice(FILE_NAMES),
        )

    def text_rows(self, definition, num_rows):
        dtypes = [column["data_type"] for column in definition["column_defs"]]

        def make_row():
            if [
                column["col_name"] for column in definition["column_defs"]
            ] == ORDER_COLUMNS:
                texts = [
                    value if value is None else str(value)
                    for value in self.order_line(TIMESTAMPS[0])
                ]
            else:
                texts = [
                    self.choice(EDGE_CASE_TEXTS[:5] if dtype == "string" else "0111")
                    for dtype in dtypes
                ]
            edge_cases = (
                (
                    EDGE_CASE_NUMBERS
                    if dtype in ("int", "float", "bool")
                    else EDGE_CASE_TEXTS
                )
                for dtype in dtypes
            )
            return [
                self.mostly(text, candidates)
                for text, candidates in zip(texts, edge_cases)
            ]

        rows = [make_row() for _ in range(num_rows)]
        return rows + rows[:3]

    def feed_stem(self, number):
        feed_type = self.choice(["DATA"] * 5 + ["recon", "ADHOC"])
        return f"ORDER_LINES_{self.choice('AB')}_{feed_type}_202406010000{number:02d}"

    def file_names(self, definition):
        if definition["paired"]:
            suffixes = [".dat", ".DAT.1", ".trg", ".trg.bak", ".txt"]
            names = [
                stem + suffix
                for stem in map(self.feed_stem, range(12))
                for suffix in self.sample(suffixes, 3)
            ]
        else:
            template = "{}{file_prefix}file {}.{file_type}"
            names = [
                template.format(self.choice(["", "", "0/"]), number, **definition)
                for number in range(12)
            ]
        jitter = timedelta(milliseconds=300 if definition["source_kind"] == "S3" else 0)
        return {
            name: self.choice(TIMESTAMPS) + self.randrange(3) * jitter for name in names
        }

    def drop_file(self, definition, name, modified_at):
        if ".trg" in name:
            values = self.choice(["1|20240601000000", "2|n/a", "n/a|", ""])
            content = f"Run_Number|Extract_End_DateTime\n{values}".encode()
        else:
            content = self.mostly(self.content(definition), [b""])
        return definition["source_path"] + name, modified_at, len(content), content

    def content(self, definition):
        file_type = definition["file_type"]
        num_rows = self.choice([0, 5, 30, 30])
        if file_type == "parquet":
            values = {
                "int": [1, 2, 3],
                "float": [1.5, float("nan")],
                "string": EDGE_CASE_TEXTS,
                "timestamp": TIMESTAMPS[:1],
            }
            columns = {
                column["col_name"]: pa.array([None, *values[column["data_type"]]])
                for column in self.sample(definition["column_defs"], 6)
            }
            indices = (
                pa.array(self.choices(range(len(column)), k=num_rows), pa.int32())
                for column in columns.values()
            )
            return make_parquet_file(
                {name: column.take(next(indices)) for name, column in columns.items()}
            )
        rows = [
            self.mostly(row, [[], row[:2], [*row, "surplus"]])
            for row in self.text_rows(definition, num_rows)
        ]
        rows = [["title"]] * definition["skip_rows"] + rows
        if file_type == "xlsx":
            return make_workbook(rows)
        dialect = {
            "delimiter": definition["field_sep"],
            "lineterminator": self.choice(["\n", "\r\n"]),
        }
        if definition["escape_char"] != '"':
            dialect |= {
                "escapechar": definition["escape_char"],
                "doublequote": False,
                "quoting": csv.QUOTE_ALL,
            }
        csv.writer(buffer := io.StringIO(), **dialect).writerows(rows)
        data = buffer.getvalue().encode(self.choice(["utf-8", "utf-8-sig"]))
        if file_type == "tar":
            member = f"{definition['member_prefix']}1.csv"
            return make_archive(
                {member: data, f"again/{member}": data, f"{member}.bak": data},
                self.choice(["w", "w:gz"]),
            )
        return gzip.compress(data) if file_type == "csv_gz" else data

    def ledger_entry(self, definition, name, timestamp):
        change_case = self.choice([str.upper, str.lower])
        return {
            "record_id": f"{self.getrandbits(64):x}",
            **{
                field: change_case(definition[field])
                for field in ("provider", "target_schema", "target_table")
            },
            **dict.fromkeys(("file_created_at", "landed_at"), timestamp),
            "file_name": name,
            "file_modified_at": self.choice(
                [timestamp.replace(microsecond=0), TIMESTAMPS[0]]
            ),
            "run_number": self.maybe(range(12)),
            "extract_begin": self.maybe(TIMESTAMPS),
            "extract_end": self.maybe(TIMESTAMPS),
            "raw_key": f"gone/{name}",
            "stage_key": self.maybe([None, "gone/staged.parquet", "Empty Source"]),
            "sequence_number": self.maybe(range(5)),
            "loaded": self.maybe([False, True]),
        }

    def report(self, report_id):
        templates = ["r_%Y.%m.%d_%H%M%S.csv", "r_%m%d", "current.txt"]
        destinations = [
            (
                kind,
                self.choice(templates),
                f"R{report_id}/{kind}/",
                self.choice(",|"),
                *self.choices([True, False], k=3),
            )
            for kind in self.sample(["csv", "excel", "control"], self.randint(1, 3))
        ]
        recipient = MANUFACTURERS[report_id % 3]
        frequency = ("month", *FREQUENCIES)[report_id]
        schedule = frequency, self.choice(WEEKDAYS), self.maybe(["beginning", "end"])
        table_name = "DB", f"{recipient.upper()}_{report_id}", "SALES"
        return (
            report_id,
            report_id != 2,
            recipient,
            *table_name,
            *schedule,
            self.maybe(["region"]),
            destinations,
        )

    def values(self):
        return (
            self.choice(EDGE_CASE_TEXTS),
            self.maybe(["Tea"]),
            self.maybe([Decimal("-0.50"), 7]),
            self.maybe([1]),
            1,
        )

    def report_rows(self, report_id):
        for record_id in self.sample(range(1, 12), 9):
            runs = [(False, run_id) for run_id in self.sample(RUN_IDS[:10], 4)] + [
                (True, self.choice(RUN_IDS[5:]))
            ]
            for is_correction, run_id in runs:
                audit = (
                    TIMESTAMPS[0],
                    None,
                    self.maybe(TIMESTAMPS[:2]),
                    self.maybe(["ana"]),
                )
                yield report_id, is_correction, run_id, record_id, *self.values(), *MONTH_BOUNDS[
                    record_id % 2
                ], *audit

    def export(self, report):
        table_name = report[3], self.mostly(report[4], [report[4].lower()]), report[5]
        file_fields = (
            self.choice(RUN_IDS[:12]),
            self.choice(FILE_NAMES),
            self.randint(0, 3),
        )
        return (
            *table_name,
            *file_fields,
            self.choice(TIMESTAMPS),
            self.maybe(TIMESTAMPS[-1:]),
        )

    def request(self, run_id, report):
        table_name = *report[3:5], report[5] + self.choice(["", "_CORRECTIONS"])
        state = (
            self.random() < 0.2,
            None,
            self.maybe(TIMESTAMPS[-1:]),
            self.mostly(None, TIMESTAMPS),
            self.random() < 0.1,
        )
        return (
            run_id,
            *table_name,
            self.choice(FILE_NAMES),
            "ana",
            self.choice(TIMESTAMPS),
            *state,
        )

    def action(self, action_id):
        if action_id < 15:
            action_type = self.choice(["correct", "correct", "restate"])
            run_id = f"new{action_id}"
        else:
            action_type = self.choice(["approve", "reject"])
            run_id = self.choice(RUN_IDS + [f"new{n}" for n in range(15)])
        request = (
            run_id,
            self.randrange(4),
            self.choice(FILE_NAMES),
            self.choice(TIMESTAMPS),
        )
        header = action_id, action_type, "Bo", self.choice(TIMESTAMPS), *request
        return [
            (*header, record_id, *self.values())
            for record_id in self.sample([None, *range(1, 12)], 5)
        ]

    def crosswalk_row(self):
        recipient = self.maybe([manufacturer.upper() for manufacturer in MANUFACTURERS])
        original_id = self.maybe([*map(str, range(8)), "01", "9000000001"])
        return (
            recipient,
            self.maybe(["patient_id", "order_id"]),
            self.maybe(["A00000000002", "X", "Y"]),
            original_id,
        )
