"""Strict JSON parsing that accepts a line only if it is exactly one object matching the schema.

By default, ``from_json`` ignores anything after the first object and coerces any value into a string field,
so two concatenated documents or a number in place of a name would be accepted as valid.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pricecast.functions.columns import any_of

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}
# The sentinel field name uses Unicode noncharacters to avoid collisions with document fields.
_SENTINEL = "\ufdd0\ufdd1"
_NON_STRING_JSON_PATTERN = r"^(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*)$)"


def with_json_object(
    df: DataFrame, output_col: str, line: Column, schema: StructType
) -> DataFrame:
    """Parse ``line`` into the struct column ``output_col``, which is null if the line does not match the schema.

    A line matches if each schema field is missing, null or of the declared type. Unknown fields are ignored.
    """

    def validate(parsed: Column) -> Column:
        value = get(parsed["values"], 1)
        expected_sentinels = array(xxhash64(line), lit(None), xxhash64(line))
        is_well_formed = parsed["bad"].isNull() & (
            parsed["values"][_SENTINEL] == expected_sentinels
        )
        needs_type_check = _any_string_field(
            value, schema, lambda text: text.rlike(_NON_STRING_JSON_PATTERN)
        )
        has_type_mismatch = when(
            needs_type_check, _has_string_type_mismatch(line, schema)
        ).otherwise(False)
        return when(
            is_well_formed & ~has_type_mismatch, value.dropFields(f"`{_SENTINEL}`")
        )

    # Exploding a one-element array stops the optimizer from inlining the parse into downstream filters.
    return df.withColumn(
        output_col,
        explode(transform(array(_parse_with_sentinels(line, schema)), validate)),
    )


def _parse_with_sentinels(line: Column, schema: StructType) -> Column:
    """Parse the line as an array element between two sentinels, so trailing text becomes a syntax error.

    Each sentinel holds the line's hash, so a line that closes the array early cannot forge one.
    """
    envelope = (
        StructType()
        .add("values", ArrayType(StructType([*schema]).add(_SENTINEL, "long")))
        .add("bad", "string")
    )
    sentinel = concat(lit(f'{{"{_SENTINEL}":'), xxhash64(line).cast("string"), lit("}"))
    return from_json(
        concat(
            lit('{"values":['), sentinel, lit(","), line, lit(","), sentinel, lit("]}")
        ),
        envelope,
        _OPTIONS,
    )


def _has_string_type_mismatch(line: Column, schema: StructType) -> Column:
    """Detect non-string values in string fields by reparsing as variants. Runs only on the rare ambiguous lines."""

    def has_type_mismatch(parsed: Column) -> Column:
        return parsed["bad"].isNotNull() | _any_string_field(
            get(parsed["values"], 1),
            schema,
            lambda variant: ~schema_of_variant(variant).isin("STRING", "VOID"),
        )

    return exists(
        array(_parse_with_sentinels(line, _strings_to_variant(schema))),
        has_type_mismatch,
    ).eqNullSafe(True)


def _any_string_field(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda item: _any_string_field(item, data_type.elementType, predicate),
        )
    if isinstance(data_type, StructType):
        fields_with_strings = (
            field
            for field in data_type
            if _strings_to_variant(field.dataType) != field.dataType
        )
        return any_of(
            _any_string_field(value[field.name], field.dataType, predicate)
            for field in fields_with_strings
        )
    return predicate(value)


def _strings_to_variant(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variant(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_variant(field.dataType))
                for field in data_type
            ]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type
