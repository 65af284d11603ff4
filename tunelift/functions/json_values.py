"""Strict JSON parsing and value extraction.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array with its own hash as a sentinel, which is the second element only if there is no
trailing content. Duplicate keys resolve to the last value; parsing enables this for the whole session.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelift.functions import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
# Matches up to and including the next brace, bracket or comma outside a string literal.
_NEXT_DELIMITER_PATTERN = r'\G(?:[^"{}\[\],]++|"(?:[^"\\]++|\\.)*+")*+[{}\[\],]'


def _with_document(
    df: DataFrame, output_col: str, framed: Column, document_expr: str
) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (
        df.withColumn("_framed", framed)
        .withColumn(output_col, evaluate_once(F.expr(document_expr)))
        .drop("_framed")
    )


def with_json_record(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct column ``output_col``, which is null unless the input is one JSON object.

    String fields read non-string values as JSON text, and struct fields are null for non-objects.
    ``from_json`` flags such type mismatches like syntax errors, so only flagged records are revalidated.
    """
    framed = F.expr(
        f"""concat('{{"records":[', {json_col}, ',{{"_end":', xxhash64({json_col}), '}}]}}')"""
    )
    parsed = F.from_json(
        framed,
        f"records array<struct<{schema}, _end bigint>>, faulty string",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = f"get(_framed.records, 1)._end = xxhash64({json_col})"
    is_well_formed = f"_framed.faulty IS NULL OR try_parse_json({json_col}) IS NOT NULL"
    return _with_document(
        df,
        output_col,
        parsed,
        f"IF({is_single_value} AND ({is_well_formed}), _framed.records[0], NULL)",
    )


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``, which is null unless the input is one JSON object."""
    parsed = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    is_single_value = (
        f"try_variant_get(_framed, '$[1]', 'bigint') = xxhash64({json_col})"
    )
    is_object = rf"startswith(trim(LEADING ' \t\r\n' FROM {json_col}), '{{')"
    return _with_document(
        df,
        output_col,
        parsed,
        f"IF({is_single_value} AND {is_object}, try_variant_get(_framed, '$[0]'), NULL)",
    )


def json_value(document: ColumnOrName, path: str) -> Column:
    """Return the variant at a dotted path, or null if a key is missing or its parent is not an object."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def json_text(
    document: ColumnOrName, path: str, raw_json: ColumnOrName, parent_path: str = "$"
) -> Column:
    """Return the string at a dotted path. Other non-null values are returned as JSON text.

    ``document`` is the variant parsed from ``parent_path`` in ``raw_json``. Variants normalize 2.0 to 2,
    so values that may contain numbers are re-read from the raw JSON.
    """
    text = F.try_variant_get(document, f"$.{path}", "string")
    raw_text = F.get_json_object(raw_json, f"{parent_path}.{path}")
    # For duplicate keys, get_json_object returns the first value instead of the last, so check that they match.
    use_raw_text = text.rlike(r"\A[-\d\[{]") & (
        F.try_parse_json(raw_text).try_cast("string") == text
    )
    return F.when(use_raw_text, raw_text).otherwise(text)


def json_members(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map from key to variant; return null for other types."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = F.str_to_map(
        F.lit("OBJECT:object,ARRAY:array,STRING:string,BOOLEAN:boolean,VOID:null")
    )
    return F.when(
        F.isnotnull(value),
        F.coalesce(F.try_element_at(type_names, sql_type), F.lit("number")),
    )


def drop_json_keys(text: ColumnOrName, keys: Collection[str]) -> Column:
    """Remove top-level keys from a well-formed JSON object string, preserving the remaining members verbatim."""

    def consume_token(state: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        offset = state["reached"] + F.length(token)
        depth = state["depth"] + F.when(delimiter.isin("{", "["), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        is_top_level = F.greatest(depth, state["depth"]) == 1
        boundaries = F.when(
            is_top_level, F.array_append(state["cuts"], offset)
        ).otherwise(state["cuts"])
        return build_state(depth, offset, boundaries)

    def build_state(depth: Column, offset: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"), offset.alias("reached"), boundaries.alias("cuts")
        )

    def split_members(state: Column) -> Column:
        boundaries = state["cuts"]
        end_offsets = F.slice(boundaries, 2, F.size(boundaries))
        return F.transform(
            end_offsets,
            lambda end, i: F.substring(
                text, boundaries[i] + 1, end - boundaries[i] - 1
            ),
        )

    def add_braces(members: Column) -> Column:
        return F.concat(F.lit("{"), members, F.lit("}"))

    initial_state = build_state(F.lit(0), F.lit(0), F.array()).cast(
        "struct<depth int, reached int, cuts array<int>>"
    )
    members = F.aggregate(
        F.regexp_extract_all(text, F.lit(_NEXT_DELIMITER_PATTERN), 0),
        initial_state,
        consume_token,
        split_members,
    )
    filtered_members = F.filter(
        members,
        lambda member: ~F.arrays_overlap(
            F.json_object_keys(add_braces(member)), F.lit(list(keys))
        ),
    )
    return add_braces(F.array_join(filtered_members, ","))
