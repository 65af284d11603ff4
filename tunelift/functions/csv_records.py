"""Strict parsing of CSV lines.

``from_csv`` repairs unclosed quotes and accepts tokens such as ``NaN`` as numbers, so malformed records
would pass as valid. Lines are therefore validated against a full-record regex before parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.functions import evaluate_once

# Possessive quantifiers prevent backtracking, which keeps matching linear in the line length.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,"]*+(?:"[^,"]*+"[^,"]*+)*+'
_TYPE_PATTERNS = {
    "int": r"[+-]?+\d++",
    "float": r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+",
    "boolean": r"(?i:true|false)",
}


def _field_pattern(sql_type: str) -> str:
    if sql_type == "string":
        return f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
    value_pattern = f"(?:{_TYPE_PATTERNS[sql_type]})?+"
    return f'(?:"{value_pattern}"|{value_pattern})'


def with_csv_record(
    df: DataFrame, line_col: str, field_types: Mapping[str, str], output_col: str
) -> DataFrame:
    """Parse ``line_col`` into the struct column ``output_col``, with string, int, float or boolean fields.

    The struct is null unless the line has exactly these fields, all quotes are closed, and every field is empty or
    valid for its type. Quotes are escaped by doubling and backslashes are literal. Only empty fields become null.
    """
    record_pattern = r"\A" + ",".join(map(_field_pattern, field_types.values())) + r"\z"
    schema = ", ".join(f"{field} {sql_type}" for field, sql_type in field_types.items())
    parsed = F.from_csv(
        line_col,
        f"{schema}, _faulty string",
        {"escape": '"', "columnNameOfCorruptRecord": "_faulty"},
    )
    valid_record = F.when(
        F.isnull("_parsed._faulty"), F.col("_parsed").dropFields("_faulty")
    )
    parsed_df = df.withColumn(
        "_parsed", F.when(F.col(line_col).rlike(record_pattern), parsed)
    )
    return parsed_df.withColumn(output_col, evaluate_once(valid_record)).drop("_parsed")


def split_csv_fields(line_col: str) -> Column:
    """Split a CSV line into an array of unquoted fields; return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    pattern = _field_pattern("string")
    terminated_line = F.concat(line_col, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(rf"\G({pattern}),")), unquote
    )
    return F.when(terminated_line.rlike(rf"\A(?:{pattern},)++\z"), fields)


def cast_csv_field(field: Column, sql_type: str) -> Column:
    """Cast a field from ``split_csv_fields`` to string, int, float or boolean; return null if empty or invalid."""
    if sql_type == "string":
        return F.nullif(field, F.lit(""))
    return F.when(
        field.rlike(rf"\A(?:{_TYPE_PATTERNS[sql_type]})\z"), field.try_cast(sql_type)
    )
