"""RFC 4180 CSV exports that round-trip losslessly.

Nulls are written as empty fields and empty strings as `""`. Timestamps are ISO-8601 in UTC with microsecond
precision. Arrays are serialized as JSON.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pulselake.functions.times import ISO_OUTPUT_OPTIONS
from pulselake.sources.folders import Folder

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be stripped from strings.
    "charToEscapeQuoteEscaping": '"',
    **ISO_OUTPUT_OPTIONS,
}
# Fields may contain line breaks, so files are not splittable and each must be read by a single task.
_ROWS_PER_FILE = 50_000


def write_csv(rows: DataFrame, export: Folder, discard_own: bool = False) -> Folder:
    """Overwrite `export` with `rows` as CSV files, each with a header and at most `_ROWS_PER_FILE` rows."""
    csv_df = rows.select(*(_to_csv_column(field) for field in rows.schema))
    writer = csv_df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return export.rewrite(
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv, discard_own
    )


def read_csv(export: Folder, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, parsing array columns from JSON."""
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if _is_array(f) else f.dataType)
            for f in schema
        ]
    )
    # A random `nullValue` matches no data, so only unquoted empty fields are null and `""` stays an empty string.
    reader = export.spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    df = reader.schema(csv_schema).csv(export.path)
    return df.select(
        *(
            F.from_json(f.name, f.dataType).alias(f.name) if _is_array(f) else f.name
            for f in schema
        )
    )


def _is_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _to_csv_column(field: StructField) -> Column:
    return (
        F.to_json(field.name).alias(field.name)
        if _is_array(field)
        else F.col(field.name)
    )
