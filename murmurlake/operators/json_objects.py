"""Strict JSON object parsing using Spark's built-in parser.

By default, `from_json` ignores trailing content after a complete object and may return partial
results for a malformed one. To detect both cases, each input is wrapped in an envelope that only
parses correctly if it contains exactly one well-formed value.
"""

import re
import secrets
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from murmurlake.operators.columns import compute_once
from murmurlake.schemas import STRING, STRINGS, record

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

# The envelope's field name. It is random so that input can't close the envelope and inject another.
_SENTINEL = f"frame_{secrets.token_hex(8)}"

# Matches the contents of a JSON string, excluding the surrounding quotes.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

# Where the schema expects a string, the parser reformats numbers as doubles, including those nested
# in arrays or objects. This matches the prefix of a value that may have been affected.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:-?\d++\.|0\z|"-?Inf|[\[{])'
# Captures the next number outside a string literal, along with the text preceding it.
_NEXT_NUMBER_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'

# With a space inserted after every quote, a value's first character identifies its JSON type.
_MEMBER_TYPES_SQL = """transform(map_values(_members), value -> CASE substring(value, 1, 1)
    WHEN ' ' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
    ELSE nvl2(value, 'number', 'null') END)"""

_LAST_TYPE_BY_NAME_SQL = """CASE WHEN size(array_distinct(_names)) = size(_names)
    THEN map_from_arrays(_names, _types)
    ELSE map_from_entries(transform(array_distinct(_names), name ->
        struct(name, element_at(_types, -int(array_position(reverse(_names), name)))))) END"""


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(column_name).cast("string"))


def is_plain_record(text: Column, field_names: Sequence[str]) -> Column:
    """Check for a JSON object with exactly these fields, in order, each a string or null.

    This is much cheaper than parsing, but gives false negatives for unusual whitespace.
    """
    fields_pattern = ", ?".join(
        f'"{re.escape(name)}": ?(?:null|"{_STRING_BODY_PATTERN}")'
        for name in field_names
    )
    return text.rlike(rf"\A\{{{fields_pattern}\}}\z")


def shape(text: Column) -> Column:
    """Replace JSON string values with empty strings, preserving keys, types and well-formedness.

    A malformed string and all text after it are replaced with three quotes, which is invalid JSON.
    """
    key_pattern = rf'"({_STRING_BODY_PATTERN})"(?=\s*+:)'
    value_pattern = f'"{_STRING_BODY_PATTERN}"'
    malformed_pattern = '(")(?s:.*+)'
    return F.regexp_replace(
        text, f"{key_pattern}|{value_pattern}|{malformed_pattern}", '"$1$2"'
    )


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` into a new column, which is null unless the text is a well-formed JSON object.

    A field whose type doesn't match the schema becomes null, or its JSON text if the schema expects
    a string. For struct schemas, numbers in that text keep their original formatting.
    """

    def parse_with_envelope(
        element_schema: StructType | MapType, source: Column = text
    ) -> Column:
        envelope = F.concat(
            F.lit(f'{{"{_SENTINEL}":['), source, F.lit(f',{{"{_SENTINEL}":"end"}}]}}')
        )
        return F.from_json(
            envelope,
            record(**{_SENTINEL: ArrayType(element_schema)}, trouble=STRING),
            _JSON_OPTIONS,
        )

    elements = F.col("_frame")[_SENTINEL]
    corrupt_record = F.col("_frame")["trouble"]
    # A corrupt record means either a syntax error or a type mismatch. A map of strings accepts any
    # value type, so reparsing those few rows as a map distinguishes the two.
    is_well_formed = (
        corrupt_record.isNull()
        | parse_with_envelope(MapType(STRING, STRING))["trouble"].isNull()
    )
    is_valid = (
        (F.size(elements) == 2)
        & F.get(elements, 1)[_SENTINEL].isNotNull()
        & is_well_formed
    )
    if isinstance(schema, MapType):
        parsed = compute_once(df, "_frame", parse_with_envelope(schema))
        return compute_once(parsed, name, F.when(is_valid, elements[0])).drop("_frame")

    # Reparse the few rows that may contain reformatted numbers, with the numbers quoted as strings.
    value = elements[0].dropFields(_SENTINEL)
    reformat_checks = (
        F.left(field, F.lit(10)).rlike(_MAYBE_REFORMATTED_PATTERN)
        for field in _iter_string_fields(value, schema)
    )
    quoted_text = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    reparsed = F.when(
        is_valid & reduce(or_, reformat_checks),
        F.get(parse_with_envelope(schema, quoted_text)[_SENTINEL], 0),
    )
    parsed = compute_once(
        df, "_frame", parse_with_envelope(record(schema, **{_SENTINEL: STRING}))
    )
    parsed = compute_once(parsed, "_again", reparsed)
    restored = F.when(F.col("_again").isNull(), value)
    restored = restored.otherwise(
        _restore_original_strings(value, F.col("_again"), schema)
    )
    return compute_once(parsed, name, F.when(is_valid, restored)).drop(
        "_frame", "_again"
    )


def _iter_string_fields(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield string fields recursively; for string arrays, the first possibly reformatted item."""
    if data_type == STRING:
        yield value
    elif data_type == STRINGS:
        yield F.get(
            F.filter(value, lambda item: item.rlike(_MAYBE_REFORMATTED_PATTERN)), 0
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_fields(value[field.name], field.dataType)


def _restore_original_strings(
    value: Column, reparsed: Column, data_type: DataType
) -> Column:
    """Replace strings in `value` with those in `reparsed`, stripping added sentinels and quotes."""
    if data_type == STRING:
        return F.regexp_replace(reparsed, f'"?{_SENTINEL}([^"]*){_SENTINEL}"?', "$1")
    if data_type == STRINGS:
        return F.transform(
            reparsed, lambda item: _restore_original_strings(item, item, STRING)
        )
    if not isinstance(data_type, StructType):
        return value
    fields = (
        _restore_original_strings(value[f.name], reparsed[f.name], f.dataType).alias(
            f.name
        )
        for f in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def with_member_types(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map from each top-level key to its JSON type, or null if the text is not a JSON object.

    For duplicate keys, the last occurrence is used.
    """
    padded_text = F.replace(text, F.lit('"'), F.lit('" '))
    df = with_parsed_json(df, "_members", padded_text, MapType(STRING, STRING))
    df = df.withColumns(
        {
            "_names": F.when(F.col("_members").isNotNull(), F.json_object_keys(text)),
            "_types": F.expr(_MEMBER_TYPES_SQL),
        }
    )
    df = compute_once(df, name, F.expr(_LAST_TYPE_BY_NAME_SQL))
    return df.drop("_members", "_names", "_types")
