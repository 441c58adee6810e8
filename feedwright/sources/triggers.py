"""Parse trigger files: small control files that signal a data file is complete and hold its extract metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.times import compact_time
from feedwright.functions.values import TYPE_PATTERNS

# Column names in the trigger file header.
RUN_NUMBER_HEADER = "Run_Number"
EXTRACT_BEGIN_HEADER = "Extract_Begin_DateTime"
EXTRACT_END_HEADER = "Extract_End_DateTime"

_HEADER_AND_FIRST_ROW_PATTERN = r"^\uFEFF?[\r\n]*([^\r\n]+)[\r\n]+([^\r\n]+)"


def parse_trigger_fields(text: Column) -> dict[str, Column]:
    """Parse ``run_number``, ``extract_begin`` and ``extract_end`` from the first row of a pipe-delimited trigger file.

    Values are looked up by header name. Missing or malformed values are null.
    """
    header, row = (
        F.split(
            F.regexp_extract(text, _HEADER_AND_FIRST_ROW_PATTERN, group_index), r"\|"
        )
        for group_index in (1, 2)
    )

    def get_value(header_name: str) -> Column:
        return F.btrim(
            F.get(row, (F.array_position(header, header_name) - 1).cast("int")),
            F.lit('"'),
        )

    run_number = get_value(RUN_NUMBER_HEADER)
    return {
        "run_number": F.when(
            run_number.rlike(TYPE_PATTERNS["int"]), run_number.try_cast("bigint")
        ),
        "extract_begin": compact_time(get_value(EXTRACT_BEGIN_HEADER)),
        "extract_end": compact_time(get_value(EXTRACT_END_HEADER)),
    }
