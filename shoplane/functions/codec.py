"""JSON order messages: encoding rows and decoding payloads.

Decoding follows strict JSON: a field is read by its exact key, integers must
be JSON integers in range, prices JSON numbers, text JSON strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplane.schemas import ORDER_FEED

ORDER_FIELDS = [f.name for f in ORDER_FEED.fields]


def payload_text(value: str | Column = "value") -> Column:
    """A binary or string payload as UTF-8 text; null stays null."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def _parsed(text: Column) -> Column:
    """The payload as a variant if it is one JSON object and nothing else, or null.

    The payload is parsed as a member of a larger object whose last member is
    its hash: a payload that closes early, or holds a second value, can't leave
    that hash in place.
    """
    check = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit('{"payload":'), text, F.lit(',"check":'), check.cast("string"), F.lit("}")))

    def payload(parsed: Column) -> Column:
        is_object = F.schema_of_variant(F.try_variant_get(parsed, "$.payload", "variant")).startswith("OBJECT")
        return F.when((F.try_variant_get(parsed, "$.check", "bigint") == check) & is_object & text.rlike(r"^[ \t\r\n]*\{"),
                      F.try_variant_get(parsed, "$.payload", "variant"))

    return _once(whole, payload)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value a single time however often ``use`` repeats it."""
    return F.transform(F.array(value), use)[0]


def is_one_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing after it."""
    return _parsed(text).isNotNull()


#: JSON types, as variants name them, that each column type accepts.
_ACCEPTED = {"bigint": "BIGINT", "int": "BIGINT", "double": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "string": "STRING"}


def _field(payload: Column, name: str, kind: str) -> Column:
    """A field's value if it has a fitting JSON type and lies in range, or null."""
    value = F.try_variant_get(payload, f"$.{name}", "variant")
    fits = F.schema_of_variant(value).rlike(f"^(?:{_ACCEPTED[kind]})$")
    return F.when(fits, F.try_variant_get(payload, f"$.{name}", kind)).alias(name)


def decode_orders(value: str | Column = "value", schema: StructType = ORDER_FEED) -> Column:
    """Decode a payload into a struct of typed order fields, or null for a bad payload.

    A null, empty or malformed payload, or one that is not a single JSON object,
    gives a null struct, so every field reads as null.  Of repeated keys the last
    counts with the recommended settings; without
    ``spark.sql.variant.allowDuplicateKeys`` such an object is malformed.  A
    wrong-typed, fractional or out-of-range field is null on its own while the
    other fields survive.
    """
    return _once(_parsed(payload_text(value)), lambda payload: F.when(payload.isNotNull(), F.struct(
        *[_field(payload, f.name, f.dataType.simpleString()) for f in schema.fields])))


def with_decoded_orders(messages: DataFrame, value: str = "value", keep: list | None = None) -> DataFrame:
    """``keep`` columns plus the five decoded order fields, one row per message.

    The decoded struct is expanded by a generator, so each message is parsed
    once even when later filters test several fields: the optimizer does not
    copy a generator's work into a filter the way it inlines projections.
    """
    return messages.select(*(keep or []), F.inline(F.array(decode_orders(value))))


def decode_order_messages(messages: DataFrame, value: str = "value",
                          keep: list[str] | None = None) -> DataFrame:
    """Expand each message into the five typed order fields, one row per message."""
    return with_decoded_orders(messages, value, keep)


def _field_text(text: Column, payload: Column, name: str) -> Column:
    """A JSON string's content or a JSON number as written; null for anything else.

    The parser keeps a number's value but not its digits, so these are taken
    from the text: of the numbers that follow the field's name anywhere in the
    payload, the first one with the parsed value.
    """
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(payload, path, "variant"))
    written = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.try_variant_get(payload, path, "double")
    same = F.filter(written, lambda digits: digits.try_cast("double") == number)
    content = F.try_variant_get(payload, path, "string")
    return (F.when(kind == "STRING", content)
            .when(kind.rlike(f"^(?:{_ACCEPTED['double']})$"), F.coalesce(F.get(same, F.lit(0)), content))
            .alias(name))


def field_texts(messages: DataFrame, value: str, fields: list[str], keep: list | None = None) -> DataFrame:
    """``keep`` columns plus the raw text of chosen fields, for one-object payloads.

    A JSON string gives its content and a JSON number its literal; any other
    value, an absent field, or a payload that is not one JSON object gives null.
    Used to explain why a typed decode failed.
    """
    text = payload_text(value)
    found = _once(_parsed(text), lambda payload: F.struct(*[_field_text(text, payload, f) for f in fields]))
    return messages.select(*(keep or []), F.inline(F.array(found)))


#: JSON types by the names that variants give them.
_JSON_TYPES = [("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null"), ("OBJECT", "object"), ("ARRAY", "array")]


def field_types(value: str | Column, expected: list[str]) -> Column:
    """``(field, json_type)`` of every top-level field of a payload, and of ``expected`` fields it lacks.

    Types are string, number, boolean, null, object and array, or missing.  A payload
    that is not one JSON object gives null.
    """
    def json_type(item: Column) -> Column:
        schema = F.schema_of_variant(item)
        return F.coalesce(*[F.when(schema.startswith(name), kind) for name, kind in _JSON_TYPES], F.lit("number"))

    def types(fields: Column) -> Column:
        present = F.transform(F.map_entries(fields), lambda f: F.struct(f.key.alias("field"), json_type(f.value).alias("json_type")))
        absent = F.array_except(F.array(*map(F.lit, expected)), F.map_keys(fields))
        return F.concat(present, F.transform(absent, lambda f: F.struct(f.alias("field"), F.lit("missing").alias("json_type"))))

    return _once(_parsed(payload_text(value)).cast("map<string,variant>"), types)


def encode_orders(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row with exactly ``columns``; nulls written as JSON null."""
    columns = list(columns or ORDER_FIELDS)
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def encode_order_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as one UTF-8 JSON message in a binary ``value`` column."""
    return df.select(F.encode(encode_orders(df, columns), "UTF-8").alias("value"))
