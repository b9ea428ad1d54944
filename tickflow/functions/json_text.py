"""Strict JSON on the JVM.

``from_json`` ignores whatever follows the first value, sends fractions through a double, keeps
every copy of a repeated map key and reports objects and booleans as text. The helpers here close
those gaps with built-in expressions, so payloads never have to cross into Python.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_size,
    arrays_zip,
    btrim,
    col,
    concat,
    expr,
    from_json,
    get,
    inline_outer,
    json_object_keys,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL = secrets.randbits(31)
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_MAX_REGEX_DEPTH = 16


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns so that a later filter reads them instead of computing them again.

    Catalyst copies a projection's expressions into every filter that it pushes down, but it
    moves no filter below the generator that produces the filter's input.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline_outer(array(values)))


def build_string_schema(keys: Iterable[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


def with_json_object(
    rows: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add ``name``: ``text`` parsed as ``schema``, or null unless it is exactly one JSON object.

    The text is parsed in the middle of a larger document, where anything after the object either
    is a syntax error or displaces the ending, whose seal no sender knows.
    """
    frame = (
        StructType()
        .add("framed", ArrayType(schema))
        .add("seal", "integer")
        .add("error", "string")
    )
    framed = concat(lit('{"framed":['), text, lit(f',null],"seal":{_SENTINEL}}}'))
    parsed = col("_parsed")
    whole = (
        parsed["error"].isNull()
        & (parsed["seal"] == _SENTINEL)
        & (array_size(parsed["framed"]) == 2)
    )
    return (
        with_columns_evaluated_once(
            rows, _parsed=from_json(framed, frame, _STRICT_JSON_OPTIONS)
        )
        .withColumn(name, when(whole, get(parsed["framed"], 0)))
        .drop("_parsed")
    )


def quote_fractions(text: Column) -> Column:
    """Turn numbers with a fraction or an exponent into strings, so that they keep every digit."""
    up_to_next_fraction = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++|-?\d++(?![.eE]))*+)({_NUMBER_PATTERN})(?=\s*[,}}\]])'
    has_fraction = text.rlike(r'"\s*:\s*-?\d+[.eE]')
    return when(
        has_fraction, regexp_replace(text, up_to_next_fraction, '$1"$2"')
    ).otherwise(text)


def get_json_field(text: Column, key: str, data_type: DataType) -> Column:
    """The value under the top-level ``key`` of a JSON object, or null if it has another type."""
    return from_json(text, StructType([StructField(key, data_type)]))[key]


def get_string_field(text: Column, key: str) -> Column:
    """The value under the top-level ``key``, or null unless it is a JSON string."""
    value = get_json_field(text, key, VariantType())
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_scalar_field(value: Column, text: Column, key: str) -> Column:
    """``value``, which was read as text from ``key``, or null if it was an object, array or boolean.

    Only values that look like one of these are parsed again.
    """
    return when(
        value.rlike(r"^(?:[{\[]|(?:true|false)\z)"), get_string_field(text, key)
    ).otherwise(value)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is named."""
    return get(transform(array(value), lambda once: use(once)), 0)


def extract_raw_entries(text: Column) -> Column:
    """A valid JSON object's members in order, as ``key`` and as the ``value``'s own untouched text.

    Of a repeated key only the last is there. A pattern finds where values end; in an object that is
    nested deeper than the pattern reaches, the brackets are counted instead.
    """
    string = f'"{_STRING_BODY_PATTERN}"'
    nested = "(?!)"
    for _ in range(_MAX_REGEX_DEPTH):
        nested = rf'[\[{{](?:[^"\[\]{{}}]++|{string}|{nested})*+[\]}}]'
    next_value = (
        rf'\G\s*+[{{,]\s*+{string}\s*+:\s*+({string}|{nested}|[^\s,"\[\]{{}}]++)'
    )

    def entries(found: Column) -> Column:
        is_whole = array_size(found["key"]) == array_size(found["value"])
        values = when(is_whole, found["value"]).otherwise(_split_values_by_depth(text))
        zipped = arrays_zip(found["key"].alias("key"), values.alias("value"))
        return _keep_last_per_key(
            found["key"], zipped.cast("array<struct<key:string,value:string>>")
        )

    values = regexp_extract_all(text, lit(next_value), 1)
    return let(
        struct(json_object_keys(text).alias("key"), values.alias("value")), entries
    )


def _split_values_by_depth(text: Column) -> Column:
    def step(state: Column, token: Column) -> Column:
        at = state["at"]
        start = state["start"]
        on_top = state["depth"] == 1
        value = btrim(substr(text, start + 1, at - start), lit(" \t\r\n"))
        return struct(
            (
                state["depth"]
                + token.isin("{", "[").cast("int")
                - token.isin("}", "]").cast("int")
            ).alias("depth"),
            (at + length(token)).alias("at"),
            when(on_top & (token == ":"), at + 1).otherwise(start).alias("start"),
            when(on_top & token.isin(",", "}"), array_append(state["values"], value))
            .otherwise(state["values"])
            .alias("values"),
        )

    tokens = regexp_extract_all(
        text, lit(rf'"{_STRING_BODY_PATTERN}"|[^"\[\]{{}},:]++|.'), 0
    )
    nothing_read = expr(
        "CAST((0, 0, 0, array()) AS struct<depth: int, at: int, start: int, values: array<string>>)"
    )
    return aggregate(tokens, nothing_read, step)["values"]


def deduplicate_map_entries(members: Column) -> Column:
    """The entries of a parsed JSON map; of a repeated key only the last."""
    return _keep_last_per_key(map_keys(members), map_entries(members))


def _keep_last_per_key(keys: Column, entries: Column) -> Column:
    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, array_size(keys)), entry["key"])

    unique = array_size(array_distinct(keys)) == array_size(keys)
    return when(unique, entries).otherwise(F.filter(entries, is_last))


def outline(text: Column) -> Column:
    """Valid JSON ``text`` with every string value emptied and every number set to 0.

    Documents with the same keys and types have the same outline.
    """
    key = rf'"{_STRING_BODY_PATTERN}"\s*+:'
    no_strings = regexp_replace(
        text, rf'({key})|("){_STRING_BODY_PATTERN}(")|\s++', "$1$2$3"
    )
    up_to_next_number = (
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+){_NUMBER_PATTERN}'
    )
    return regexp_replace(no_strings, up_to_next_number, "$10")


def payload_json(document: Column) -> Column:
    """A struct or map as the JSON text that is stored. Fetched text is stored as it came."""
    return to_json(document, {"ignoreNullFields": "false", "timeZone": "UTC"})
