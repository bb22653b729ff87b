"""Typed reads of top-level fields from a flat JSON object text.

All fields of one envelope are parsed by a single ``from_json`` so that the
text is scanned once per row.  Text and integer fields are parsed as strings
(Spark hands back the JSON text of numbers and booleans for a string field);
float fields are parsed as doubles, which yields NULL for strings, booleans
and nested values.  The defaults turn missing, null and unreadable values into
'' / 0 / 0.0, the behaviour of the warehouse's bronze layer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.specs import JsonField

# Integers are read through a wide decimal so that exponent forms such as
# 2.81534E9 and values beyond 2^53 keep every digit before the cut to bigint.
_INT_VIA = T.DecimalType(38, 18)

# Non-numeric tokens (NaN, Infinity) are not JSON numbers.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def parse_schema(fields: Iterable[JsonField]) -> T.StructType:
    seen: dict[str, T.DataType] = {}
    for f in fields:
        seen.setdefault(f.key, T.DoubleType() if f.kind == "float" else T.StringType())
    return T.StructType([T.StructField(k, t, True) for k, t in seen.items()])


def parse_texts(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as the first of two array elements, the second being empty.

    ``from_json`` ignores what follows an object.  Inside an array, trailing
    text breaks the array or changes its length, which ``single_object`` sees.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), _JSON_OPTIONS)


def single_object(parsed: Column) -> Column:
    """The struct parsed by ``parse_texts``; NULL when the text is not exactly one JSON object."""
    return F.when(F.size(parsed) == 2, F.get(parsed, F.lit(0)))


def parse_object(text: Column, fields: Iterable[JsonField]) -> Column:
    """Parse ``text`` once into a struct holding every key the fields need.  Of a repeated key the last value counts."""
    return single_object(parse_texts(text, parse_schema(fields)))


def kind_schema(keys: Iterable[str]) -> T.StructType:
    """The schema that keeps each key's value as it is, for ``value_kind``."""
    return T.StructType([T.StructField(k, T.VariantType(), True) for k in keys])


def json_text(value: Column, fill: bool = True) -> Column:
    return F.coalesce(value, F.lit("")) if fill else value


def json_int(value: Column, fill: bool = True) -> Column:
    cut = value.try_cast(_INT_VIA).try_cast(T.LongType())
    return F.coalesce(cut, F.lit(0).cast("bigint")) if fill else cut


def json_float(value: Column, fill: bool = True) -> Column:
    return F.coalesce(value, F.lit(0.0)) if fill else value


def typed_field(parsed: Column, f: JsonField, fill: bool = True) -> Column:
    raw = parsed.getField(f.key)
    if f.kind == "text":
        out = json_text(raw, fill)
    elif f.kind == "int":
        out = json_int(raw, fill)
    elif f.kind == "float":
        out = json_float(raw, fill)
    else:
        raise ValueError(f"unknown field kind {f.kind!r}")
    return out.alias(f.name)


def value_kind(value: Column) -> Column:
    """The JSON type of a variant value: 'missing', 'null', 'number', 'string' or 'other'."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit("number"))
        .when(kind == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def json_kind(text: Column, key: str) -> Column:
    """The JSON type of a top-level key.

    A text that is not a JSON object counts as missing every key.
    """
    return value_kind(single_object(parse_texts(text, kind_schema([key]))).getField(key))
