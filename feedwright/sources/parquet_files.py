"""Read source Parquet files with Spark's built-in reader, matching columns by normalized name."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.definitions.datasets import (
    AUDIT_COLUMNS,
    Field,
    normal_name,
    working_name,
)
from feedwright.functions.columns import column, quote_identifier
from feedwright.functions.times import moment
from feedwright.operators.cleaning import union_batches
from feedwright.session import changed_settings
from feedwright.sources.native import (
    PATH_COLUMN,
    escape_glob_paths,
    input_file_path,
    replace_path_with_file_column,
    with_readable_location,
)
from feedwright.storage.files import opened
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tables import empty_dataframe
from feedwright.storage.tasks import per_file_udf

# Spark has no unsigned integers, so it reads these as the next wider type.
_UNSIGNED_TO_SIGNED_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
}


def scan_parquet(
    files_df: DataFrame, fields: Sequence[Field], file_column: str
) -> DataFrame:
    """Read Parquet files into ``file_column``, ``row_no``, the declared columns, and then any extra columns.

    Footers are read on the executors first, so errors name the unreadable file. Files with the same schema share a scan.
    """
    spark = files_df.sparkSession
    footer_schema = per_file_udf(_read_footer_schema, pa.binary())(
        file_column, "source"
    )
    locations_df = checkpoint(
        with_readable_location(files_df).select(
            file_column, "location", footer_schema.alias("footer")
        )
    )
    locations_by_schema = defaultdict(list)
    for schema, location in locations_df.select("footer", "location").collect():
        locations_by_schema[bytes(schema)].append(location)

    column_mapping = {
        normal_name(field.col_name): field.working_name for field in fields
    }
    scan_dfs = [empty_dataframe(spark, f"{PATH_COLUMN} string, row_no bigint")]
    for serialized_schema, locations in sorted(locations_by_schema.items()):
        schema = pa.ipc.read_schema(pa.py_buffer(serialized_schema))
        names = (
            column_mapping.setdefault(normal_name(name), working_name(name))
            for name in schema.names
        )
        scan_dfs.append(
            _scan(spark, schema, locations).toDF(PATH_COLUMN, "row_no", *names)
        )
    if reserved_names := column_mapping.keys() & set(AUDIT_COLUMNS):
        raise ValueError(
            f"The files use the reserved column names {sorted(reserved_names)}"
        )

    df = union_batches(scan_dfs)
    missing_fields = (field for field in fields if field.working_name not in df.columns)
    df = df.withColumns(
        {
            field.working_name: F.lit(None).cast(field.spark_type)
            for field in missing_fields
        }
    )
    return replace_path_with_file_column(df, locations_df, file_column).select(
        file_column, "row_no", *map(column, column_mapping.values())
    )


def _read_footer_schema(file: object, source: str | bytes) -> bytes:
    """Serialize the file's schema without null-typed columns, sorted by name so that column order is ignored."""
    with opened(file, source) as stream:
        schema = parquet.ParquetFile(
            stream, coerce_int96_timestamp_unit="us"
        ).schema_arrow
    column_types = {
        field.name: _UNSIGNED_TO_SIGNED_TYPES.get(field.type, field.type)
        for field in schema
        if not pa.types.is_null(field.type)
    }
    return pa.schema(sorted(column_types.items())).serialize().to_pybytes()


def _scan(
    spark: SparkSession, schema: pa.Schema, locations: Sequence[str]
) -> DataFrame:
    """Read files that share a schema, truncating nanosecond timestamps to microseconds.

    Spark can only read nanosecond timestamps as longs, and only with ``nanosAsLong`` enabled.
    """
    nanos_columns = {
        field.name
        for field in schema
        if pa.types.is_timestamp(field.type) and field.type.unit == "ns"
    }

    def convert_column(field: pa.Field) -> Column:
        if field.name not in nanos_columns:
            return column(field.name)
        micros = F.expr(f"{quote_identifier(field.name)} div 1000")
        if field.type.tz:
            return F.timestamp_micros(micros)
        return F.timestamp_add("MICROSECOND", micros, moment(datetime(1970, 1, 1)))

    read_schema = pa.schema(
        field.with_type(pa.int64()) if field.name in nanos_columns else field
        for field in schema
    )
    df = spark.read.schema(
        from_arrow_schema(read_schema, prefer_timestamp_ntz=True)
    ).parquet(*escape_glob_paths(locations))
    df = df.select(
        input_file_path(),
        F.col("_metadata.row_index") + 1,
        *map(convert_column, schema),
    )
    if not nanos_columns:
        return df
    with changed_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        return checkpoint(df)
