"""Canonical JSON serialization and strict field-level JSON parsing.

Fields are parsed as variants, so a type mismatch does not invalidate other fields or the row, and
numeric strings remain distinguishable from numbers.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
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

# Serialize timestamps in UTC with microsecond precision.
TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Maps the first three letters of a variant type name to its JSON type.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object'
)"""
# Randomly generated to avoid collisions with payload keys.
_SENTINEL = f"seal_{secrets.token_hex(12)}"
# Tokenizes JSON into strings, numbers and the text between them.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*|[^"0-9-]+'


def to_json_text(payload: Column, keep_nulls: bool) -> Column:
    """Serialize a struct as compact JSON, omitting null fields unless ``keep_nulls`` is set."""
    return to_json(payload, {**TIME_OPTIONS, "ignoreNullFields": not keep_nulls})


def sorted_struct(
    schema: StructType, get_field: Callable[[str], Column] = col
) -> Column:
    """Build a struct of the schema's columns with keys recursively sorted in ascending order.

    Spark writes JSON in field order, so equal values always serialize to the same string.
    """
    names = sorted(schema.names)
    return struct(
        *[
            _sort_keys(get_field(name), schema[name].dataType).alias(name)
            for name in names
        ]
    )


def _sort_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return when(value.isNotNull(), sorted_struct(data_type, value.getField))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: _sort_keys(item, data_type.elementType))
    if isinstance(data_type, MapType):
        keys = sort_array(map_keys(value))
        values = transform(
            keys, lambda key: _sort_keys(value[key], data_type.valueType)
        )
        return map_from_arrays(keys, values)
    return value


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in nested objects, keeping the last value as at the top level.

    Spark only exposes this as a session config. The parsers below set it on the active session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_fields(text: Column | str, names: Iterable[str] = ()) -> Column:
    """Parse the named top-level fields into a struct of variants.

    Returns null unless ``text`` is exactly one JSON object. Use the result as a top-level column
    in ``select`` or ``withColumn``, not nested in another expression.
    """
    fields = [StructField(name, VariantType()) for name in names]
    return _parse_object(text, StructType(fields).add(_SENTINEL, "string"))


def parse_all_fields(text: Column | str) -> Column:
    """Like ``parse_fields``, but return all top-level fields as a map from name to variant."""
    return _parse_object(text, MapType(StringType(), VariantType()))


def _parse_object(text: Column | str, data_type: DataType) -> Column:
    allow_duplicate_keys(SparkSession.active())
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # a two-element array and accept it only if the second parsed element is the appended sentinel.
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))
    schema = StructType().add(_SENTINEL, ArrayType(data_type)).add("fault", "string")

    def unwrap(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        fields = get(elements, 0)
        trailer = get(elements, 1)
        is_valid = (
            parsed.fault.isNull()
            & (size(elements) == 2)
            & trailer[_SENTINEL].isNotNull()
        )
        if isinstance(data_type, MapType):
            fields = _deduplicate_keys(fields)
        return when(is_valid, fields)

    # Exploding a one-element array stops Catalyst from inlining the parse into downstream filters.
    return explode(
        transform(array(from_json(wrapped, schema, _STRICT_OPTIONS)), unwrap)
    )


def _deduplicate_keys(fields: Column) -> Column:
    """Keep the last value for each duplicate map key, consistent with struct parsing."""
    keys = map_keys(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array' or 'object', or null if null or missing."""
    return try_element_at(expr(_JSON_TYPES), substring(schema_of_variant(value), 1, 3))


def json_string(value: Column) -> Column:
    """Return the decoded string if the value is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(json_type(value) == "number", value.try_cast("double"))


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def json_strings(fields: Column, names: Iterable[str]) -> list[Column]:
    """Return a ``json_string`` column for each named field, aliased to the field name."""
    return [json_string(fields[name]).alias(name) for name in names]


def json_shape(fields: Column) -> Column:
    """Return each field's name and JSON type. Shapes have far lower cardinality than payloads."""
    return transform(
        map_entries(fields),
        lambda entry: struct(
            entry.key.alias("name"), json_type(entry.value).alias("type")
        ),
    )


def canonicalize_value(value: Column) -> Column:
    """Return a canonical string for comparing JSON values, or null if null or missing.

    Key order, whitespace, escapes and number formatting are normalized at every nesting level.
    """
    tokens = regexp_extract_all(value.cast("string"), lit(_JSON_TOKEN), 0)
    normalized = transform(
        tokens,
        lambda token: when(
            token.rlike("^[-0-9]"), _canonicalize_number(token)
        ).otherwise(token),
    )
    as_string = concat(lit('"'), json_string(value))
    return coalesce(
        as_string, when(~is_variant_null(value), array_join(normalized, ""))
    )


def _canonicalize_number(token: Column) -> Column:
    """Format integers at full precision to keep long IDs distinct, and other numbers as doubles."""
    as_integer = token.try_cast("decimal(38,0)")
    as_double = token.try_cast("double")
    return when(
        as_integer.cast("double") == as_double, as_integer.cast("string")
    ).otherwise(as_double.cast("string"))


def canonicalize_object(fields: Column) -> Column:
    """Return a sorted array of canonicalized non-null top-level fields for equality checks."""
    values = transform_values(fields, lambda _, value: canonicalize_value(value))
    return sort_array(
        F.filter(map_entries(values), lambda entry: entry.value.isNotNull())
    )
