"""Reading reverse-geocoder answers (JSON text) with Spark's VARIANT type.

An answer is parsed once with ``try_parse_json``; malformed text becomes
null instead of failing the job. Paths are then read with
``try_variant_get``, and array items are kept only when they are JSON
objects, so a stray ``[]`` inside an array skips that item only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_body(body: Column | str = "body") -> Column:
    """The answer as a VARIANT; null when the text is not one complete JSON value.

    The parser stops after the first value. Text with more behind it fails to
    parse as the one item of an array or as the one field of an object.
    """
    body = F.col(body) if isinstance(body, str) else body
    item = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    value = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(item.isNotNull() & value.isNotNull(), F.try_parse_json(body))


def with_answer(responses: DataFrame) -> DataFrame:
    """Add ``answer``, the parsed body, for later steps to read from."""
    return responses.withColumn("answer", parse_body("body"))


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object; never null."""
    return F.coalesce(_type_of(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    """True when the variant holds a JSON array; never null."""
    return F.coalesce(_type_of(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the variant holds a JSON string; never null."""
    return F.coalesce(_type_of(v) == "STRING", F.lit(False))


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), or null."""
    return F.try_variant_get(v, path, "variant")


_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _status(v: Column, kind: str) -> Column:
    found = F.schema_of_variant(F.try_variant_get(v, "$.status", "variant"))
    numeric = (found == "STRING") | found.rlike(_NUMERIC_TYPES)
    return F.when(F.coalesce(numeric, F.lit(False)), F.try_variant_get(v, "$.status", kind))


def status_code(v: Column) -> Column:
    """The ``status`` field as an int when it is a number or numeric text, else null."""
    return _status(v, "int")


def is_usable(v: Column) -> Column:
    """An answer whose status is a number, or numeric text, other than zero; never null."""
    number = _status(v, "double")
    return F.coalesce(~F.isnan(number) & (number != 0), F.lit(False))


def object_items(v: Column, path: str) -> Column:
    """The object items of the array at ``path``; null when there is no such array."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.filter(arr, is_object)


def string_field_values(items: Column, name: str) -> Column:
    """For an array of objects, the ``name`` values that are JSON strings, in order."""
    path = f"$.{name}"
    kept = F.filter(items, lambda x: is_string(F.try_variant_get(x, path, "variant")))
    return F.transform(kept, lambda x: F.try_variant_get(x, path, "string"))


def business_area_names(v: Column) -> Column:
    """Names of ``regeocode.addressComponent.businessAreas``; empty unless the answer is usable."""
    items = object_items(v, "$.regeocode.addressComponent.businessAreas")
    names = string_field_values(items, "name")
    return F.when(is_usable(v) & names.isNotNull(), names)\
        .otherwise(F.array().cast("array<string>"))
