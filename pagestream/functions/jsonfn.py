"""JSON helpers: decoding message bytes, strict validity, field access."""

from __future__ import annotations

import json

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

# The Arrow-batched helpers below run on executors; ship this module's code
# with them so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# from_json options: JSON proper, not the single-quoted dialect Spark allows by default.
# Spark's own limits on the length of texts and numbers and on nesting would reject valid messages.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE",
                       "maxStringLen": "2147483647", "maxNumLen": "2147483647", "maxNestingDepth": "100000"}


def decode_utf8(value: Column) -> Column:
    """Message bytes as text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _open_texts(kind: DataType) -> DataType:
    """The type with a variant in place of each text, as Spark would turn other values into text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _open_texts(f.dataType)) for f in kind.fields])
    return VariantType() if isinstance(kind, StringType) else kind


def _close_texts(value: Column, kind: DataType, flags: tuple[str, ...], name: str = "") -> Column:
    if isinstance(kind, StructType):
        fields = F.struct(*[_close_texts(value[f.name], f.dataType, flags, f.name).alias(f.name) for f in kind.fields])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, StringType):
        allowed = ["STRING", "BOOLEAN"] if name in flags else ["STRING"]
        return F.when(F.schema_of_variant(value).isin(allowed), F.try_variant_get(value, "$", "string"))
    return value


_WHOLE = "_whole_text"


def parse_object(text: Column, schema: StructType, flags: tuple[str, ...] = ()) -> Column:
    """The fields of ``schema`` from a text that is one JSON object, else null.

    Text fields take JSON strings only; those named in ``flags`` also take true and false.  The
    text is read as the only element of an array, so anything behind the object makes it invalid.
    Only a text that could close this array itself is also read as the only field of an object.
    """
    read = StructType([*_open_texts(schema).fields, StructField(_WHOLE, StringType())])

    def parse(t: Column) -> Column:
        element, field = F.concat(F.lit("["), t, F.lit("]")), F.concat(F.lit(f'{{"{_WHOLE}":'), t, F.lit("}"))
        wrapped = F.when(t.rlike(r"\}\s*\]"), F.array(element, field)).otherwise(F.array(element))
        return F.transform(wrapped, lambda w: F.from_json(w, ArrayType(read), STRICT_JSON_OPTIONS))

    def settle(p: Column) -> Column:
        one, field = F.get(p, F.lit(0)), F.get(F.get(p, F.lit(1)), F.lit(0))
        return F.when((F.size(one) == 1) & ((F.size(p) == 1) | field[_WHOLE].isNotNull()), _close_texts(F.get(one, F.lit(0)), schema, flags))

    # Text and parse are arguments of functions of one element, so that each is worked out once.
    return F.get(F.transform(F.transform(F.array(text), parse), settle), F.lit(0))


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _json_kind(text) -> str | None:
    if text is None:
        return None
    if isinstance(text, (bytes, bytearray)):
        try:
            text = bytes(text).decode("utf-8")
        except UnicodeDecodeError:
            return None
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_int=len)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


@F.pandas_udf(StringType())
def json_kind(values: pd.Series) -> pd.Series:
    """Kind of the single JSON value a text (or UTF-8 bytes) holds, else null.

    Strict: one complete value with only white space around it, no NaN or
    Infinity, valid UTF-8.  Spark's own JSON readers stop after the first
    value and accept trailing text, so this check runs as an Arrow-batched
    helper on the executors.
    """
    return values.map(_json_kind)


def meta_id(payload: Column) -> Column:
    """``meta.id`` of a JSON payload when it is a string, else ``'no_id'``."""
    schema = StructType([StructField("meta", StructType([StructField("id", StringType())]))])
    return F.coalesce(parse_object(payload, schema)["meta"]["id"], F.lit("no_id"))
