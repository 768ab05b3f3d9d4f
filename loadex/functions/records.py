"""Checks and typed values of JSON insert records, as column expressions.

A record is valid when it is a JSON object whose only top-level fields are
``booleanField`` (absent, null or a JSON boolean), ``bytesField`` (absent, null or
a string of standard padded base64) and ``recordField`` (absent, null or an object
holding at most ``stringField``, itself absent, null or a string). Names are
case-sensitive; key order and spacing do not matter. JSON types are read from the
parsed VARIANT value, so a string "true" is not taken for a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadex.operators.computed import with_computed

# Top-level fields of an insert record, and the one field of its nested record.
RECORD_FIELDS = ["booleanField", "bytesField", "recordField"]
NESTED_FIELDS = ["stringField"]

# Refusal reasons, in the order they are tested.
REASONS = ["not_json", "bad_boolean", "bad_bytes", "bad_record", "unknown_field"]

# Standard base64 with padding: groups of four, the last possibly padded.
BASE64_TEXT = r'^(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z'


# Stands behind a record while it is parsed, to show that the record ends where its text does.
_END = "end of record"


def parse_record(record: Column) -> Column:
    """The record as a VARIANT; NULL unless its whole text is one JSON value."""
    pair = F.try_parse_json(F.concat(F.lit("["), record, F.lit(f',"{_END}"]')))
    closed = F.try_variant_get(pair, "$[1]", "string") == _END
    return F.when(closed & F.variant_get(pair, "$[2]", "variant").isNull(), F.variant_get(pair, "$[0]", "variant"))


def _present(v: Column) -> Column:
    """The field exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _no_other_keys(json_text: Column, allowed: list[str]) -> Column:
    keys = F.json_object_keys(json_text)
    return F.size(F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))) == 0


def check_records(df: DataFrame, record: str = "record") -> DataFrame:
    """Add ``reason`` (NULL for a valid record) and the typed ``boolean_field``,
    ``bytes_field`` and ``string_field`` (NULL for an invalid record).

    Each stage (parse, field lookup, verdict, typed values) is computed once per row.
    """
    staged = with_computed(df, _v=parse_record(F.col(record)))
    v = F.col("_v")
    staged = with_computed(staged,
                           _b=F.variant_get(v, "$.booleanField", "variant"),
                           _y=F.variant_get(v, "$.bytesField", "variant"),
                           _r=F.variant_get(v, "$.recordField", "variant"))
    b, y, r = F.col("_b"), F.col("_y"), F.col("_r")
    s = F.variant_get(r, "$.stringField", "variant")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    bool_ok = ~_present(b) | (F.schema_of_variant(b) == "BOOLEAN")
    bytes_ok = ~_present(y) | ((F.schema_of_variant(y) == "STRING")
                               & F.variant_get(y, "$", "string").rlike(BASE64_TEXT))
    record_ok = ~_present(r) | (F.schema_of_variant(r).startswith("OBJECT<")
                                & _no_other_keys(F.to_json(r), NESTED_FIELDS)
                                & (~_present(s) | (F.schema_of_variant(s) == "STRING")))
    known_only = _no_other_keys(F.col(record), RECORD_FIELDS)
    reason = (F.when(~is_object, "not_json")
              .when(~F.coalesce(bool_ok, F.lit(False)), "bad_boolean")
              .when(~F.coalesce(bytes_ok, F.lit(False)), "bad_bytes")
              .when(~F.coalesce(record_ok, F.lit(False)), "bad_record")
              .when(~F.coalesce(known_only, F.lit(False)), "unknown_field"))
    staged = with_computed(staged, reason=reason)
    valid = F.col("reason").isNull()
    staged = with_computed(
        staged,
        boolean_field=F.when(valid, F.variant_get(v, "$.booleanField", "boolean")),
        bytes_field=F.when(valid, F.unbase64(F.variant_get(v, "$.bytesField", "string"))),
        string_field=F.when(valid, F.variant_get(v, "$.recordField.stringField", "string")))
    return staged.drop("_v", "_b", "_y", "_r")


def content_key(record: Column) -> Column:
    """Comparable content of a record: its canonical JSON when it parses (object keys are
    stored sorted, spacing dropped), else its text; NULL records share one key."""
    parsed = F.to_json(parse_record(record))
    return (F.when(record.isNull(), F.lit("N"))
            .when(parsed.isNotNull(), F.concat(F.lit("J"), parsed))
            .otherwise(F.concat(F.lit("T"), record)))
