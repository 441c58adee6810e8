"""Schema inference for datasets with no declared columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from feedwright.definitions.datasets import DATA_TYPES, Field, FileFormat
from feedwright.functions.columns import column
from feedwright.operators.cleaning import normalize_nulls, parse_field
from feedwright.sources.headers import read_headers
from feedwright.sources.readers import read_files

# Types to try when parsing string values, in order of precedence.
_CANDIDATE_TYPES = ("int", "float", "bool")


def infer_fields(files_df: DataFrame, file_format: FileFormat) -> tuple[Field, ...]:
    """Infer fields from the first header by ``file_no``, giving each the first type that parses all of its values.

    Names are normalized, and all-null columns default to string. Parquet files keep their own types regardless of
    the field types.
    """
    headers_df = read_headers(files_df, file_format, "file_no").where(
        F.size("header") > 0
    )
    string_fields = tuple(
        map(Field, headers_df.agg(F.min_by("header", "file_no")).first()[0] or ())
    )
    if not string_fields or file_format.file_type == "parquet":
        return string_fields

    def infer_type(name: str) -> Column:
        value = column(name)
        parse_checks = {
            data_type: parse_field(Field(name, data_type), value).isNotNull()
            for data_type in _CANDIDATE_TYPES
        }
        candidates = (
            F.when(F.bool_and(F.when(value.isNotNull(), check)), data_type)
            for data_type, check in parse_checks.items()
        )
        return F.coalesce(*candidates, F.lit("string"))

    names = [field.working_name for field in string_fields]
    df = normalize_nulls(
        read_files(files_df, file_format, string_fields, "file_no"), names
    )
    inferred_types = df.agg(*map(infer_type, names)).first()
    return tuple(
        Field(field.col_name, data_type)
        for field, data_type in zip(string_fields, inferred_types)
    )


def field_for(stored: StructField) -> Field:
    """Build the field definition for a column of an existing table."""
    stored_as = stored.dataType.simpleString()
    data_type = next(
        (
            candidate
            for candidate in _CANDIDATE_TYPES
            if DATA_TYPES[candidate] == stored_as
        ),
        "string",
    )
    return Field(stored.name, data_type, stored_as=stored_as)
