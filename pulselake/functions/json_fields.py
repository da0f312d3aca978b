"""Strict, typed access to top-level JSON fields, using a single parse in the JVM.

With a string schema, `1` and `"1"` are indistinguishable, and parsing them as variants is several times slower. To
preserve the type, a space is inserted after every quote before parsing. This never affects whether the text is
valid JSON, and it means that a value starts with a space if and only if it is a string.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import ISO_OUTPUT_OPTIONS

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# Group 1 captures everything before the next number outside a string; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)'


def parse_json_fields(
    rows: DataFrame, column: str, field_names: Collection[str]
) -> DataFrame:
    """Parse `column` so the result supports `is_json_object` and a `JsonField` for each of `field_names`."""
    # Wrapping the parse in a generator stops downstream filters from re-evaluating it.
    parsed_df = rows.selectExpr(
        "*",
        f"{column} AS _json_text",
        f"explode(array({_parse_json_sql(column, field_names)})) AS _json",
    )
    return parsed_df.withColumn("_json", F.expr(_valid_object_sql("_json")))


def drop_parsed_json(rows: DataFrame) -> DataFrame:
    return rows.drop("_json_text", "_json")


def is_json_object() -> Column:
    """Check whether the parsed text was exactly one JSON object. If not, all of its fields are null."""
    return F.expr("_json IS NOT NULL")


@dataclass(frozen=True)
class JsonField:
    """A top-level field of the JSON parsed by `parse_json_fields`. For duplicate keys, the last value is used."""

    name: str

    def json(self, if_absent: str = "null") -> Column:
        """Return the field as JSON text."""
        # Distinguishing a missing field from an explicit null costs another parse, so only do it when needed.
        is_present = f"array_contains(json_object_keys(_json_text), '{self.name}')"
        fallback = (
            "'null'"
            if if_absent == "null"
            else f"if({is_present}, 'null', '{if_absent}')"
        )
        return F.expr(f"""CASE
            WHEN {self._is_string} THEN btrim(to_json(array({self._text})), '[]')
            WHEN {self._raw} IS NOT NULL THEN {self._text}
            ELSE {fallback} END""")

    def text(self) -> Column:
        """Return strings and nulls unchanged, and any other value as JSON text."""
        # The parser reformats decimals as doubles. Re-parse with all numbers quoted to preserve the original digits.
        quoted_json = (
            f"""regexp_replace(_json_text, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
        )
        is_decimal = f"NOT {self._is_string} AND contains({self._raw}, '.') AND {self._double} IS NOT NULL"
        return F.expr(
            f"if({is_decimal}, {self._reread('string', quoted_json)}, {self._text})"
        )

    def number(self) -> Column:
        """Cast a number, decimal string or boolean (as 1 or 0) to double. Return null for anything else."""
        return F.expr(
            f"""CASE
            WHEN {self._raw} IN ('true', 'false') THEN double({self._raw} = 'true')
            WHEN NOT {self._is_string} OR {self._raw} RLIKE r'{_DECIMAL_PATTERN}' THEN {self._double} END"""
        )

    def if_string(self) -> Column:
        return F.expr(f"CASE WHEN {self._is_string} THEN {self._text} END")

    def if_integer(self) -> Column:
        return F.expr(
            f"CASE WHEN NOT {self._is_string} THEN try_cast({self._raw} AS bigint) END"
        )

    def if_number(self) -> Column:
        return F.expr(f"CASE WHEN NOT {self._is_string} THEN {self._double} END")

    def if_list(self) -> Column:
        """Return the elements of a JSON array as strings, or null if the field is not an array."""
        return F.expr(
            f"CASE WHEN startswith({self._raw}, '[') THEN {self._reread('array<string>')} END"
        )

    def is_null(self) -> Column:
        return F.expr(f"{self._raw} IS NULL")

    def is_blank(self) -> Column:
        """Check whether the field is missing, null, zero, false, or an empty string, array or object."""
        return F.expr(
            f"coalesce({self._raw}, ' ') IN (' ', '0', '0.0', '-0.0', 'false', '[]', '{{}}')"
        )

    def is_true(self) -> Column:
        """Check whether the field is JSON true or the number 1. Strings never match."""
        return F.expr(_is_true_sql(self._raw))

    @property
    def _raw(self) -> str:
        return f"_json.` {self.name}`"

    @property
    def _is_string(self) -> str:
        return f"startswith({self._raw}, ' ')"

    @property
    def _double(self) -> str:
        # The parser returns a number that overflows a double as "Infinity", including the quotes.
        return f"""try_cast(btrim({self._raw}, '"') AS double)"""

    @property
    def _text(self) -> str:
        """SQL for the value without the inserted spaces. Values with embedded quotes are rare and are re-parsed."""
        return f"""CASE
            WHEN contains({self._raw}, '"') THEN {self._reread("string")}
            WHEN {self._is_string} THEN substr({self._raw}, 2) ELSE {self._raw} END"""

    def _reread(self, data_type: str, json_sql: str = "_json_text") -> str:
        return f"from_json({json_sql}, '`{self.name}` {data_type}').`{self.name}`"


def has_true_field(column: str, field_name: str) -> Column:
    """Evaluate `JsonField.is_true` for a rarely set flag, parsing only the rows that pass a cheap prefilter.

    A candidate row has the field name followed by `true` or a digit, or a Unicode escape that could encode the name.
    An even cheaper substring check first excludes most rows: those where the name only ever precedes `false`.
    """
    has_non_false_value = (
        f"""contains(replace({column}, '{field_name}": false', ''), '{field_name}"')"""
    )
    is_candidate = rf"""({has_non_false_value} AND {column} RLIKE r'{field_name}"\s*:\s*[t0-9]') OR contains({column}, r'\u')"""
    flag = (
        f"({_valid_object_sql(_parse_json_sql(column, [field_name]))}).` {field_name}`"
    )
    return F.expr(f"CASE WHEN {is_candidate} THEN {_is_true_sql(flag)} ELSE false END")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters do not re-evaluate them."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def build_json_object(**fields: object) -> Column:
    """Serialize columns and literals as a JSON object, including null fields."""
    struct_col = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
    return F.to_json(struct_col, {"ignoreNullFields": "false", **ISO_OUTPUT_OPTIONS})


def build_json_object_from_raw(raw_fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from values that are already serialized as JSON."""
    pairs = (
        F.concat(F.lit(f'"{name}": '), value) for name, value in raw_fields.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}"))


def deterministic_id(*key_columns: Column) -> Column:
    """Hash a natural key into an id, so that a retried job assigns the same ids to its rows."""
    return F.md5(
        build_json_object(
            **{f"part{index}": column for index, column in enumerate(key_columns)}
        )
    )


def _parse_json_sql(column: str, field_names: Collection[str]) -> str:
    """Build SQL that parses the text as the first element of an array whose second element is a `seal` sentinel.

    Spark's parser ignores trailing content after the first value, but it only reaches the sentinel if there is none.
    The input cannot forge the sentinel, because all of its keys start with a space.
    """
    wrapped_json = f"""concat('{{"items":[', replace({column}, '"', '" '), ',{{"seal":true}}]}}')"""
    fields_ddl = "".join(f"` {name}`: string, " for name in field_names)
    return f"from_json({wrapped_json}, 'items array<struct<{fields_ddl}seal: boolean>>, broken string', {_STRICT_JSON_OPTIONS})"


def _valid_object_sql(parsed_sql: str) -> str:
    """Build SQL that returns the struct of fields if the text was exactly one JSON object, and null otherwise."""
    return f"CASE WHEN {parsed_sql}.broken IS NULL AND get({parsed_sql}.items, 1).seal THEN {parsed_sql}.items[0] END"


def _is_true_sql(raw_sql: str) -> str:
    return f"coalesce({raw_sql} IN ('true', '1', '1.0'), false)"
