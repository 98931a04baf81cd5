"""JSON payloads of order messages: typed parsing and keyed encoding.

Parsing is strict about JSON types: a text field takes only a JSON string,
a double field only a JSON number, an integer field only a JSON integer.
Anything else (a quoted amount, a number where text is declared) is NULL
for that field alone.  Text that is not one JSON object gives NULL in
every field.  Each text is parsed once: declared fields are read as VARIANT
and then checked for their JSON types, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_EVENT_FIELDS

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]


def _typed(value: Column, data_type: T.DataType) -> Column:
    kind = F.schema_of_variant(value)
    if isinstance(data_type, T.StringType):
        return F.when(kind == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(data_type, T.IntegerType):
        return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "int"))
    if isinstance(data_type, T.DoubleType):
        return F.when(
            kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"),
            F.try_variant_get(value, "$", "double"),
        )
    raise TypeError(f"unsupported payload type {data_type}")


# Plain JSON only: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "_end"


def _object_shaped(text: Column) -> Column:
    """Text that, without surrounding JSON whitespace, starts with '{' and ends with '}'."""
    bare = F.btrim(text, F.lit(" \t\r\n"))
    return bare.startswith("{") & bare.endswith("}")


def with_json_object(df: DataFrame, text: Column, kind: str, found: str) -> DataFrame:
    """``df`` with ``found``: the JSON object in ``text``, parsed as ``kind``; NULL for anything but one complete object.

    ``kind`` is a struct with a string field ``_end``, or a map.  The parser stops
    after the first complete value, so the text is read as the first of two
    elements, the second holding a hash of the text.  Only if exactly these two are
    found was the text one value from its first character to its last: no text
    can close the list early and still be followed by its own hash.  The parsed
    list passes through a one-element ``explode``: merged into one projection,
    every use of a field would parse the text again.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]'))
    parsed = df.select(
        "*", (_object_shaped(text)).alias("_shaped"), mark.alias("_mark"),
        F.explode(F.array(F.from_json(listed, f"array<{kind}>", JSON_OPTIONS))).alias("_elements"),
    )
    end = F.get("_elements", F.lit(1))[END_MARK].cast("string")
    whole = F.col("_shaped") & (F.size("_elements") == 2) & (end == F.col("_mark"))
    return parsed.select(*[F.col(c) for c in df.columns], F.when(whole, F.get("_elements", F.lit(0))).alias(found))


def with_json_fields(
    df: DataFrame, text: Column, fields: list[tuple[str, T.DataType]] = ORDER_EVENT_FIELDS
) -> DataFrame:
    """``df`` with one typed column per declared field of the JSON object held in ``text``."""
    kind = f"struct<{', '.join(f'`{name}`: VARIANT' for name, _ in fields)}, {END_MARK}: STRING>"
    parsed = with_json_object(df, text, kind, "_object")
    return parsed.select(*[F.col(c) for c in df.columns], *[_typed(F.col("_object")[name], dtype).alias(name) for name, dtype in fields])


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT: string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def json_string_field(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with a top-level field of a JSON object, where it is a JSON string, else NULL."""
    return with_json_fields(df, text, [(name, T.StringType())])


def encode_json_object(columns: list[Column]) -> Column:
    """UTF-8 bytes of one JSON object of ``columns``; NULLs are written as null."""
    return F.encode(
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), "UTF-8"
    )


def encode_key(text: Column) -> Column:
    """UTF-8 bytes of a message key; NULL or empty text gives a NULL key."""
    return F.when(text.isNotNull() & (text != ""), F.encode(text, "UTF-8"))
