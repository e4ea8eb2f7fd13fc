"""Strict JSON payload parsing that distinguishes missing keys, nulls, numbers and quoted numbers."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a JSON number literal.
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Patterns for values that vary between messages, each mapped to a placeholder of the same type.
_VALUE_PLACEHOLDERS = {
    _JSON_NUMBER_PATTERN: "0",
    r'"[^"\\\x00-\x1f]*+"': '""',
    rf"\[{_JSON_NUMBER_PATTERN}(?:, ?{_JSON_NUMBER_PATTERN})*+\]": "[]",
}


def parse_json_object(payload: Column) -> Column:
    """Parse a string or binary payload as a variant, or return null unless it is exactly one JSON object.

    Duplicate keys also yield null unless ``spark.sql.variant.allowDuplicateKeys`` is enabled.
    """
    text = payload.cast("string")
    # The parser ignores anything after the first value. Wrap the payload in an array ending with its
    # own hash, so trailing text causes either a syntax error or a checksum mismatch.
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    values = from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1).try_cast("bigint") == checksum),
            get(parsed, 0),
        )

    return when(
        text.rlike(r"\A\s*\{"), get(transform(array(values), unwrap_if_valid), 0)
    )


def mask_json_values(payload: Column) -> Column:
    """Replace plain numbers, strings and numeric arrays with placeholders, without parsing the payload.

    Keys, types and syntax errors are preserved, so payloads with the same schema usually yield the same string.
    """
    text = payload.cast("string")
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        # A quote directly after a letter or digit can only be a closing quote, in this case of a key.
        text = regexp_replace(
            text, rf'":(?<=\w":) ?{pattern}(?=[\s,}}])', f'":{placeholder}'
        )
    return text


def extract_json_text(document: Column | str, path: str) -> Column:
    """Return the value at ``path`` as JSON text: ``null`` for a JSON null, but SQL null for a missing key."""
    return to_json(try_variant_get(document, path, "variant"))


def parse_json_number(text: Column, quoted: str | None = None) -> Column:
    """Parse JSON text as a number, or return null. Strings matching the ``quoted`` pattern are also accepted."""
    if quoted:
        text = when(
            text.startswith('"'), regexp_extract(text, rf'\A"({quoted})"\z', 1)
        ).otherwise(text)
    return text.try_cast("double")


def extract_key_paths(document: Column) -> Column:
    """Return a variant's distinct ``key_path`` and ``json_type`` pairs, traversing nested objects but not arrays.

    The UDF is a nested function, so executors do not need this package installed.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        float: "number",
        type(None): "null",
    }

    def collect_key_paths(text: str | None) -> list[tuple[str, str]]:
        # Use a set because a key containing a dot can produce the same path as a nested key.
        paths = set()
        stack = [("", json.loads(text, parse_int=float))] if text else []
        while stack:
            prefix, members = stack.pop()
            paths.update(
                (prefix + key, json_types[type(value)])
                for key, value in members.items()
            )
            stack += [
                (f"{prefix}{key}.", value)
                for key, value in members.items()
                if isinstance(value, dict)
            ]
        return list(paths)

    @arrow_udf("array<struct<key_path: string, json_type: string>>")
    def key_paths_udf(texts: pa.Array) -> pa.Array:
        entry_type = pa.struct({"key_path": pa.string(), "json_type": pa.string()})
        return pa.array(map(collect_key_paths, texts.to_pylist()), pa.list_(entry_type))

    return key_paths_udf(to_json(document))
