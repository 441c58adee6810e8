"""Dataset definitions: source location, file format, data quality checks and load settings.

Definitions are validated on construction, so invalid config fails a run before any file is processed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime
from typing import Any

from feedwright.definitions.warehouses import Warehouse

# Maps each rule to its required settings.
RULES = {
    "not_null": (),
    "is_numeric": (),
    "value_between": ("min_value", "max_value"),
    "greater_than": ("min_value",),
    "less_than": ("max_value",),
    "match_regex": ("regex",),
}
# Maps each supported data type to the Spark type used to store it.
DATA_TYPES = {
    "string": "string",
    "int": "bigint",
    "float": "double",
    "bool": "boolean",
    "date": "string",
    "timestamp": "string",
}
FILE_TYPES = ("csv", "csv_gz", "tar", "xlsx", "parquet")
SOURCE_KINDS = ("SFTP", "S3")
CADENCES = ("daily", "hourly")
LOAD_MODES = ("append", "replace", "upsert")

# Columns added by ingestion: audit columns in the target table, and internal columns in intermediate steps.
AUDIT_COLUMNS = ("inserted_on", "source_data", "updated_on", "updated_by")
INTERNAL_COLUMNS = (
    "file_no",
    "file_name",
    "file_modified_at",
    "row_no",
    "sequence_number",
    "stage_date",
    "copies",
    "passed",
    "failed_checks",
)
_RAW_VALUES_COLUMN = "__delivered"


def working_name(name: str) -> str:
    """Return a source column's name in staging, quarantine and hooks, suffixed if it clashes with an internal name."""
    return (
        name + _RAW_VALUES_COLUMN
        if name.lower() in INTERNAL_COLUMNS or name.endswith(_RAW_VALUES_COLUMN)
        else name
    )


def delivered_name(name: str) -> str:
    """Return the original column name, as used in the target table. Inverse of ``working_name``."""
    return name.removesuffix(_RAW_VALUES_COLUMN)


def normal_name(name: str) -> str:
    """Normalize a column name for header comparison."""
    return name.strip(" ").lower().replace(" ", "_")


def validate_choice(
    label: str, value: Any, choices: Sequence[str] | Mapping[str, Any]
) -> None:
    if value not in choices:
        raise ValueError(f"Unknown {label} {value!r}; choose from {', '.join(choices)}")


def parse_key_columns(key: str | Sequence[str] | None) -> list[str]:
    """Parse key column names from a list or a comma-separated string."""
    names = key.split(",") if isinstance(key, str) else key or ()
    return [name.strip() for name in names if name.strip()]


def validate_load_mode(mode: str, key: Sequence[str]) -> None:
    validate_choice("load mode", mode, LOAD_MODES)
    if mode == "upsert" and not key:
        raise ValueError("An upsert needs a key")


@dataclass(frozen=True)
class Check:
    """A data quality rule for a single column. Bounds appear verbatim in failure reasons."""

    rule_name: str
    min_value: str | float | None = None
    max_value: str | float | None = None
    regex: str | None = None

    def __post_init__(self) -> None:
        validate_choice("rule", self.rule_name, RULES)
        for setting in RULES[self.rule_name]:
            value = getattr(self, setting)
            if value is None:
                raise ValueError(f"The rule {self.rule_name} needs {setting}")
            if setting != "regex":
                float(value)


@dataclass(frozen=True)
class Field:
    """A column in a dataset's schema.

    ``stored_as`` overrides the Spark type, e.g. ``decimal(18,2)`` for monetary amounts. Dates and timestamps
    are stored as strings unless ``time_format`` specifies a Spark datetime pattern.
    """

    col_name: str
    data_type: str = "string"
    checks: tuple[Check, ...] = ()
    stored_as: str | None = None
    time_format: str | None = None

    def __post_init__(self) -> None:
        validate_choice("data type", self.data_type, DATA_TYPES)
        if self.time_format and self.data_type not in ("date", "timestamp"):
            raise ValueError(
                f"{self.col_name} has a time format but is no date or timestamp"
            )

    @property
    def working_name(self) -> str:
        return working_name(self.col_name)

    @property
    def spark_type(self) -> str:
        if self.time_format:
            return "date" if self.data_type == "date" else "timestamp_ntz"
        return self.stored_as or DATA_TYPES[self.data_type]

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Field":
        return cls(
            **{
                **config,
                "checks": tuple(Check(**check) for check in config.get("checks") or ()),
            }
        )


@dataclass(frozen=True)
class FileFormat:
    """Options for parsing a source file.

    Set ``multiline`` to false if the feed's quoted fields never contain line breaks. This makes large,
    uncompressed files splittable, so multiple tasks can read them in parallel.
    """

    file_type: str = "csv"
    field_sep: str = ","
    quote_char: str = '"'
    escape_char: str = '"'
    skip_rows: int = 1
    member_prefix: str = ""
    member_suffix: str = ".csv"
    multiline: bool = True

    def __post_init__(self) -> None:
        validate_choice("file type", self.file_type, FILE_TYPES)
        if (
            not self.field_sep
            or len(self.quote_char) != 1
            or len(self.escape_char) != 1
        ):
            raise ValueError(
                "A format needs a separator, one quote character and one escape character"
            )


@dataclass(frozen=True)
class Dataset:
    """Configuration for a file feed and its target table.

    An ``SFTP`` source is a flat, shared drop folder whose files are matched by name prefix and ingested once. An ``S3``
    source is a directory tree whose objects are re-ingested when overwritten. In a ``paired`` feed, a data file
    is ingested only after its trigger file arrives. Files modified before ``date_start`` are ignored.

    If ``column_defs`` is empty, the first run infers the schema from its files. If ``check_headers`` is set, a header
    that doesn't match the schema fails the run instead of columns being mapped by position. If ``warehouse`` is set,
    the target table is in that SQL database instead of the lake.

    ``quality_hook`` replaces the declared checks: see ``operators.quality.validate_rows``. ``transform_hook``
    transforms each file's valid rows before staging: see ``operators.hooks.FileRows``.
    """

    dataset: str
    provider: str
    target_schema: str
    target_table: str
    source_path: str
    column_defs: tuple[Field, ...] = ()
    file_format: FileFormat = FileFormat()
    source_kind: str = "SFTP"
    file_prefix: str = ""
    paired: bool = False
    cadence: str = "daily"
    load_mode: str = "append"
    primary_key: str = ""
    target_database: str = ""
    date_start: datetime | None = None
    enabled: bool = True
    check_headers: bool = False
    quality_hook: Callable | None = None
    transform_hook: Callable | None = None
    warehouse: Warehouse | None = None

    def __post_init__(self) -> None:
        validate_choice("source kind", self.source_kind, SOURCE_KINDS)
        validate_choice("cadence", self.cadence, CADENCES)
        validate_load_mode(self.load_mode, self.key)
        lowercase_names = [name.lower() for name in self.column_names]
        if len(set(lowercase_names)) < len(lowercase_names):
            raise ValueError(
                f"{self.dataset} needs columns whose names differ in more than case"
            )
        if reserved_names := set(lowercase_names) & set(AUDIT_COLUMNS):
            raise ValueError(
                f"{self.dataset} uses the reserved column names {sorted(reserved_names)}"
            )

    @property
    def column_names(self) -> list[str]:
        return [field.col_name for field in self.column_defs]

    @property
    def working_names(self) -> list[str]:
        return [field.working_name for field in self.column_defs]

    @property
    def key(self) -> list[str]:
        return parse_key_columns(self.primary_key)

    @property
    def target_name(self) -> tuple[str, str, str]:
        return self.target_database, self.target_schema, self.target_table

    @property
    def storage_prefix(self) -> str:
        """The common prefix of the dataset's raw and staging storage keys."""
        return f"{self.provider}/{self.source_kind}/{self.target_schema}/{self.target_table}"

    def with_checks(self, overrides: Mapping[str, Check]) -> "Dataset":
        """Return a copy in which each column's override replaces its existing check with the same rule name."""

        def apply_override(field: Field) -> Field:
            override = overrides.get(field.col_name)
            checks = (
                (
                    override
                    if override and override.rule_name == check.rule_name
                    else check
                )
                for check in field.checks
            )
            return replace(field, checks=tuple(checks))

        return replace(self, column_defs=tuple(map(apply_override, self.column_defs)))

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Dataset":
        """Build a definition from a flat mapping, such as a definitions table row or a YAML document."""
        settings = {name: value for name, value in config.items() if value is not None}
        format_options = {
            field.name: settings.pop(field.name)
            for field in fields(FileFormat)
            if field.name in settings
        }
        settings["column_defs"] = tuple(
            map(Field.from_dict, settings.get("column_defs", ()))
        )
        if "date_start" in settings:
            settings["date_start"] = datetime.fromisoformat(str(settings["date_start"]))
        if "warehouse" in settings:
            settings["warehouse"] = Warehouse.from_dict(settings["warehouse"])
        return cls(**settings, file_format=FileFormat(**format_options))
