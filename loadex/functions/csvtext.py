"""CSV text as column expressions: framing, splitting, typed conversion and formatting.

All patterns are Java regular expressions evaluated by Spark. Quantifiers are
possessive so that fields several kilobytes long are matched without backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               MapType, ShortType, StringType, StructType)

NESTED = (ArrayType, MapType, StructType)

BOM = "﻿"

# A quoted field: inside the quotes, "" and \" each stand for one quote, and a
# backslash before any other character is kept as data.
QUOTED_FIELD = r'"(?:[^"\\]++|""|\\"|\\)*+"'
# An unquoted field does not begin with a quote.
# It may hold pairs of quotes further on, which are data, as are commas between them.
PLAIN_FIELD = r'(?:[^,"]++(?:"[^"]*+"|[^,"]++)*+)?+'
_FIELD = rf'(?:{QUOTED_FIELD}|{PLAIN_FIELD})'
# A line whose quoting is well formed: fields separated by commas.
WELL_QUOTED_LINE = rf'^{_FIELD}(?:,{_FIELD})*+\z'
# One field per match of a line prefixed by a comma: every field follows one comma,
# so no match is empty and an empty first field is not skipped.
FIELD_CAPTURE = rf',({QUOTED_FIELD}|{PLAIN_FIELD})'

# event_id text: optional spaces and sign around decimal digits.
ID_TEXT = r'^ *[+-]?[0-9]+ *\z'
# event_loss_amt text: a decimal number, exponent allowed, spaces around it.
AMOUNT_TEXT = r'^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z'


def strip_cr(line: Column) -> Column:
    """Drop one carriage return that ends the line."""
    return F.regexp_replace(line, "\r\\z", "")


def strip_bom(line: Column) -> Column:
    """Drop a byte-order mark that starts the text."""
    return F.regexp_replace(line, f"^{BOM}", "")


def frame_line(line: Column, is_first: Column) -> Column:
    """A line without its framing: the BOM of a file's first line and a final CR."""
    return strip_cr(F.when(is_first, strip_bom(line)).otherwise(line))


def well_quoted(line: Column) -> Column:
    return line.rlike(WELL_QUOTED_LINE)


def raw_fields(line: Column) -> Column:
    """Array of raw field texts (quotes still in place) of a well-quoted line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_CAPTURE), 1)


def decode_field(field: Column) -> Column:
    """Value of one raw field: a quoted field loses its quotes and its escapes."""
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.regexp_replace(inner, r'""|\\"', '"')).otherwise(field)


def split_plain(line: Column) -> Column:
    """Split on every comma after dropping trailing empty fields; a blank line has no fields."""
    trimmed = F.regexp_replace(line, r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def plain_value(c: Column) -> Column:
    """Text of one value in the plain export style; NULL prints as null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def field_text(c: Column, data_type: DataType) -> Column:
    """The value as an export writes it: bytes as base64, records, lists and maps as JSON, others unchanged."""
    if isinstance(data_type, BinaryType):
        return F.base64(c)
    return F.to_json(c, {"ignoreNullFields": "false"}) if isinstance(data_type, NESTED) else c


def quoted_value(c: Column, is_text: bool) -> Column:
    """Text of one value as an RFC 4180 field: NULL is empty, '' and special text are quoted."""
    if not is_text:
        return F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = (c == "") | c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


# RFC 4180 text. A record is quoted segments and unquoted runs up to an unquoted
# line end (LF or CR LF) or the end of the text; a lone CR outside quotes is data.
RFC_RECORD = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++|\r(?!\n))*+(?:\r?\n|\z)'
RFC_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
RFC_PLAIN_FIELD = r'[^,"]*+'
_RFC_FIELD = rf'(?:{RFC_QUOTED_FIELD}|{RFC_PLAIN_FIELD})'
RFC_WELL_FORMED = rf'^{_RFC_FIELD}(?:,{_RFC_FIELD})*+\z'
RFC_FIELD_CAPTURE = rf',({RFC_QUOTED_FIELD}|{RFC_PLAIN_FIELD})'


def rfc_records(text: Column) -> Column:
    """Array of the records of a CSV text, each without its line end.

    A text that does not split cleanly (an unclosed quote, a stray quote) yields
    records whose lengths fall short of the text's; see :func:`rfc_covers`.
    """
    found = F.filter(F.regexp_extract_all(text, F.lit(f"({RFC_RECORD})"), 1), lambda r: r != "")
    return found


def rfc_covers(text: Column, records: Column) -> Column:
    """True when the raw records (with line ends) found in ``text`` cover all of it."""
    lengths = F.aggregate(records, F.lit(0).cast("bigint"), lambda acc, r: acc + F.length(r))
    return lengths == F.length(text)


def strip_line_end(record: Column) -> Column:
    return F.regexp_replace(record, r"\r?\n\z", "")


def rfc_fields(record: Column) -> Column:
    """Raw fields of one record (quotes in place); NULL when the record is not well formed."""
    return F.when(record.rlike(RFC_WELL_FORMED),
                  F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(RFC_FIELD_CAPTURE), 1))


def rfc_value(field: Column, empty_as_null: bool) -> Column:
    """Value of one RFC field. A quoted field loses its quotes and doubled quotes; an
    unquoted empty field is NULL when ``empty_as_null``, else ''."""
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    plain = F.when(field == "", F.lit(None).cast("string")).otherwise(field) if empty_as_null else field
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(plain)


def not_converted(text: Column, value: Column) -> Column:
    """True for non-empty text whose converted ``value`` is NULL."""
    return text.isNotNull() & (text != "") & value.isNull()


def convert_text(text: Column, data_type: DataType, keep_empty: bool = False) -> tuple[Column, Column]:
    """(value, failed) converting field text to a column type.

    '' is NULL for every type but text, and bytes with ``keep_empty``. Records, lists and maps are JSON. Whole numbers take digits with an optional
    sign and spaces; decimals and floating point also take a fraction and an exponent
    (decimals round half away from zero); other types follow Spark's casts. A value
    fails when non-empty text does not convert.
    """
    if isinstance(data_type, StringType):
        return text, F.lit(False)
    if isinstance(data_type, (LongType, IntegerType, ShortType, ByteType)):
        value = F.when(text.rlike(ID_TEXT), F.trim(text).try_cast(data_type))
    elif isinstance(data_type, (DecimalType, DoubleType, FloatType)):
        value = F.when(text.rlike(AMOUNT_TEXT), F.trim(text).try_cast(data_type))
    elif isinstance(data_type, BinaryType):
        value = F.when((text != "") | F.lit(keep_empty), F.try_to_binary(text, F.lit("base64")))
    elif isinstance(data_type, NESTED):
        value = F.try_variant_get(F.try_parse_json(text), "$", data_type.simpleString())
    else:
        value = F.when(text != "", text.try_cast(data_type))
    return value, not_converted(text, value)
