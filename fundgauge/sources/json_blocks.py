"""Parse a named block of records from JSON responses using only built-in Spark functions.

A body is an object or an array of objects, such as ``[{}, {"history": [{...}, {...}]}]``. Nearly
all bodies match that schema and are parsed once. Because one mismatched element would make the
schema discard the whole response, the remaining bodies fall back to level-by-level parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, when

_RECORD_TYPE = "map<string, string>"
_SKIPPED_RECORD_TYPE = "struct<unread: string>"

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

# The parser stops after one value, so this sentinel is appended to detect trailing garbage.
_END_SENTINEL = "end of body 5f0c1d7e"

# The parser converts numbers to doubles, so any that could lose precision are quoted first.
# The pattern scans token by token so that it never matches digits inside a string.
_LOSSY_NUMBER_PATTERN = r"(?=-?+(?:[\d.]{16}|[\d.]++[eE]))-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
_OTHER_TOKEN_PATTERN = (
    rf"""[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++"""
)
_UP_TO_LOSSY_NUMBER_PATTERN = (
    rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_LOSSY_NUMBER_PATTERN})"
)

# Matches part of every lossy number. Bodies without a match skip the token scan.
_LOSSY_NUMBER_PREFILTER_PATTERN = r"\d(?:[eE]|[\d.]{15})"


def with_record_count(responses: DataFrame, block: str) -> DataFrame:
    """Replace ``error`` and ``body`` with the block's ``size``; null if the response failed."""
    parsed_df = parse_block(responses, block, _SKIPPED_RECORD_TYPE)
    return parsed_df.selectExpr("* EXCEPT (records)", "array_size(records) AS size")


def parse_block(
    responses: DataFrame, block: str, record_type: str = _RECORD_TYPE
) -> DataFrame:
    """Replace ``error`` and ``body`` with the block's ``records``; non-object records become null.

    ``records`` is null if the response has an error or is not valid JSON. The block is read from
    the first object that has its name as a key. If there is no such object, or the block is not an
    array, ``records`` is empty.
    """
    normalized_df = responses.selectExpr(
        "* EXCEPT (error, body)",
        r"body RLIKE r'^[ \t\r\n]*\[' AS _is_list",
        "CASE WHEN error IS NULL THEN if(_is_list, body, '[' || body || ']') END AS _list",
    )
    parsed_df = _parse_level_by_level(
        _parse_with_schema(normalized_df, block, record_type), block, record_type
    )
    return parsed_df.selectExpr(
        *(name for name in responses.columns if name not in ("error", "body")),
        "CASE WHEN _length = 1 OR _is_list AND _length >= 0 "
        "THEN coalesce(_records, array()) END AS records",
    )


def parse_block_fields(
    responses: DataFrame, block: str, fields: Sequence[str]
) -> DataFrame:
    """Like :func:`parse_block`, but parse each record into a struct of string ``fields``.

    ``fields`` must be lowercase and match keys case-insensitively; the last duplicate key is used.
    Missing keys, JSON nulls and non-object records yield null. Numbers keep their exact value, but
    not always their original formatting.
    """
    quoted_body = regexp_replace("body", _UP_TO_LOSSY_NUMBER_PATTERN, '$1"$2"')
    lossless_body = when(
        col("body").rlike(_LOSSY_NUMBER_PREFILTER_PATTERN), quoted_body
    ).otherwise(col("body"))
    entries_sql = """transform(records, record -> struct(
        reverse(transform(map_keys(record), key -> lower(key))) AS keys,
        reverse(map_values(record)) AS texts))"""
    fields_sql = ", ".join(
        f"get(record.texts, int(array_position(record.keys, '{name}')) - 1) AS {name}"
        for name in fields
    )
    parsed_df = parse_block(responses.withColumn("body", lossless_body), block)
    return parsed_df.withColumn(
        "records", expr(f"transform({entries_sql}, record -> struct({fields_sql}))")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_block_fields` records to rows: other columns, ``record_no``, fields."""
    other_columns = [name for name in parsed_df.columns if name != "records"]
    # A non-outer explode makes Spark filter out empty arrays first, which parses every body again.
    exploded_df = parsed_df.selectExpr(
        *other_columns, "posexplode_outer(records) AS (_index, _record)"
    )
    return exploded_df.filter("_index IS NOT NULL").selectExpr(
        *other_columns, "_index + 1 AS record_no", "_record.*"
    )


def extract_block_records(
    responses: DataFrame, block: str, fields: Sequence[str]
) -> DataFrame:
    """Parse a block from the responses and flatten it with :func:`explode_records`."""
    return explode_records(parse_block_fields(responses, block, fields))


def _parse_with_schema(df: DataFrame, block: str, record_type: str) -> DataFrame:
    """Add ``_length`` and ``_records`` for each ``_list`` that matches the expected schema.

    A schema cannot distinguish a null block from a missing one, which matters if a second block
    follows. Bodies that repeat the block name, or might via Unicode escapes, use the fallback.
    """
    element_type = f"struct<`{block}`: array<{record_type}>, mark: string>"
    schema = f"lists array<array<{element_type}>>, misfit string"
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'misfit')"
    with_sentinel = (
        f"""'{{"lists": [' || _list || ', [{{"mark": "{_END_SENTINEL}"}}]]}}'"""
    )
    block_key = f'"{block}"'
    matches_schema = rf"""
        _whole.misfit IS NULL
        AND size(_whole.lists) = 2 AND get(_whole.lists, 1).mark = array('{_END_SENTINEL}')
        AND octet_length(_list) - octet_length(replace(_list, '{block_key}')) <= {len(block_key)}
        AND NOT contains(_list, r'\u00')"""
    parsed_df = df.withColumn(
        "_whole", expr(f"from_json({with_sentinel}, '{schema}', {options})")
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_whole)",
        f"CASE WHEN {matches_schema} THEN size(get(_whole.lists, 0)) END AS _length",
        f"get(array_compact(get(_whole.lists, 0).`{block}`), 0) AS _records",
    )


def _parse_level_by_level(df: DataFrame, block: str, record_type: str) -> DataFrame:
    """Fill in ``_length`` and ``_records`` for other valid arrays, parsing each level as text."""
    # Prefix a space to string elements starting with a brace so they are not mistaken for objects.
    sanitized_json = r"""regexp_replace(_list, r'([\[,]\s*")\{', '$1 {')"""
    with_sentinel = f"""CASE WHEN _length IS NULL THEN '[' || {sanitized_json} || ',["{_END_SENTINEL}"]]' END"""
    levels_sql = f"from_json({with_sentinel}, 'array<array<string>>', map({_STRICT_JSON_OPTIONS}))"
    is_valid = f"size(_levels) = 2 AND get(_levels, 1) = array('{_END_SENTINEL}')"
    has_block = (
        f"startswith(part, '{{') AND array_contains(json_object_keys(part), '{block}')"
    )
    records_sql = _block_records_sql("_holder", block, record_type)
    return (
        df.withColumn("_levels", expr(levels_sql))
        .withColumn(
            "_holder", expr(f"get(filter(get(_levels, 0), part -> {has_block}), 0)")
        )
        .selectExpr(
            "* EXCEPT (_length, _records)",
            f"if({is_valid}, size(get(_levels, 0)), _length) AS _length",
            f"if(_length IS NULL, {records_sql}, _records) AS _records",
        )
    )


def _block_records_sql(json_column: str, block: str, record_type: str) -> str:
    """Build SQL that parses an object's block, provided the last value for its key is an array."""
    # Prefix a space to string values starting with a bracket so they are not mistaken for arrays.
    sanitized_json = rf"""regexp_replace({json_column}, r'(:\s*")\[', '$1 [')"""
    entries_sql = f"map_entries(from_json({sanitized_json}, 'map<string, string>'))"
    last_value_sql = f"try_element_at(filter({entries_sql}, entry -> entry.key = '{block}'), -1).value"
    elements_sql = f"from_json({json_column}, '`{block}` array<string>', map({_STRICT_JSON_OPTIONS})).`{block}`"
    record_sql = (
        f"from_json(CASE WHEN startswith(text, '{{') THEN text END, '{record_type}')"
    )
    return f"CASE WHEN startswith({last_value_sql}, '[') THEN transform({elements_sql}, text -> {record_sql}) END"
