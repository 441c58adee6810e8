"""Column expressions for parsing raw strings into typed values and formatting typed values as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StringType

# Null placeholders written by providers' tools. Matched case-sensitively against the whole cell.
NULL_TOKENS = ("None", "nan", "NaN", "nat", "NaT", "")
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

# Spark's casts are more lenient than these patterns (``1d``, ``0x1p3``, ``NaN``, tabs), so validate before casting.
TYPE_PATTERNS = {
    "int": r"^ *[+-]?[0-9]+ *\z",
    "float": r"(?i)^ *[+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity) *\z",
    "bool": rf"(?i)^ *(?:{'|'.join(TRUE_TOKENS + FALSE_TOKENS)}) *\z",
}


def is_null_token(text: Column) -> Column:
    return text.isin(*NULL_TOKENS)


def nan_as_null(value: Column, data_type: DataType) -> Column:
    return (
        F.when(~F.isnan(value), value)
        if isinstance(data_type, (DoubleType, FloatType))
        else value
    )


def blank_as_null(value: Column, data_type: DataType) -> Column:
    """Replace empty strings and NaN with null."""
    if isinstance(data_type, StringType):
        return F.when(value != "", value)
    return nan_as_null(value, data_type)


def tokens_as_null(value: Column, data_type: DataType) -> Column:
    """Replace null tokens and NaN with null."""
    if isinstance(data_type, StringType):
        return F.when(~is_null_token(value), value)
    return nan_as_null(value, data_type)


def number(text: Column) -> Column:
    """Parse a decimal or infinity string as a double. Returns null for anything else."""
    return F.when(text.rlike(TYPE_PATTERNS["float"]), text.try_cast("double"))


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as a string for file export. Returns null for null and NaN."""
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        return F.initcap(text)
    if isinstance(data_type, (DoubleType, FloatType)):
        # Spark uses scientific notation outside 0.001 to 10,000,000, which would affect ordinary amounts.
        fixed_point = F.regexp_replace(
            text.try_cast("decimal(38,20)").cast("string"), r"(?<!\.)0+\z", ""
        )
        use_fixed_point = (
            text.contains("E") & (F.abs(value) >= 1e-4) & (F.abs(value) < 1e16)
        )
        return F.when(use_fixed_point, fixed_point).when(~F.isnan(value), text)
    return text
