"""Parsing of feed lines: framing, binding by position or by header, and typed conversion.

A feed is a table of physical lines ``(file_path, line_no, line, received_at)``; a
file is its lines in ``line_no`` order. Every step below is a column expression or a
per-file aggregate; no file is gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadex.functions import csvtext as T
from loadex.operators.computed import with_computed
from loadex.operators.joins import broadcast_if_small
from loadex.schemas import FEED_HEADER_NAMES, LOSS_COLUMNS, LOSS_EVENT

# Failure reasons of a line under positional loading, in the order they are tested.
LINE_STATUSES = ["blank", "open_quote", "too_few_fields", "bad_id", "bad_amount"]


def file_heads(lines: DataFrame) -> DataFrame:
    """One row per file: its first line number, first line (framed), arrival time and size.

    A partial aggregate: each task sends one row per file it holds, so a file with a
    large share of the lines costs no more than any other.
    """
    heads = lines.groupBy("file_path").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("line", "line_no").alias("first_raw"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
    )
    return heads.withColumn("first_line", T.strip_cr(T.strip_bom(F.col("first_raw"))))


def path_date(path: Column) -> Column:
    """The business date in a feed path (``.../YYYY/MM/DD/...``), NULL if there is none."""
    parts = F.regexp_extract(path, r"/(\d{4})/(\d{2})/(\d{2})/", 0)
    return F.try_to_date(F.regexp_replace(parts, "^/|/$", ""), "yyyy/MM/dd")


def frame(lines: DataFrame) -> DataFrame:
    """Add ``framed``: the line without a first-line BOM and without a final CR.

    Only first lines that start with a BOM need to know they are first; those few
    ``(file_path, line_no)`` pairs are joined back as a measured broadcast.
    """
    bom_firsts = (lines.where(F.col("line").startswith(T.BOM))
                  .groupBy("file_path").agg(F.min("line_no").alias("_bom_no"))
                  .join(lines.groupBy("file_path").agg(F.min("line_no").alias("_first_no")), "file_path")
                  .where(F.col("_bom_no") == F.col("_first_no"))
                  .select("file_path", F.col("_first_no").alias("line_no"), F.lit(True).alias("_is_first")))
    joined = lines.join(broadcast_if_small(bom_firsts), ["file_path", "line_no"], "left")
    return (joined.withColumn("framed", T.frame_line(F.col("line"), F.coalesce(F.col("_is_first"), F.lit(False))))
            .drop("_is_first"))


def bind_by_position(framed: DataFrame, width: int = 4, empty_as_null: bool = False) -> DataFrame:
    """Add ``f1``..``f<width>`` (text, NULL on a bad line) and ``reason`` (NULL on a good line).

    Fields are split as quoted CSV; a line is bad when blank, badly quoted or shorter
    than ``width`` fields. Further fields are ignored and values are not trimmed. With
    ``empty_as_null`` an unquoted empty field is NULL; a quoted one stays ''.
    """
    line = F.col("framed")
    staged = with_computed(framed, _fields=F.when(T.well_quoted(line), T.raw_fields(line)))
    reason = (F.when(line == "", "blank")
              .when(F.col("_fields").isNull(), "open_quote")
              .when(F.size("_fields") < width, "too_few_fields"))
    good = reason.isNull()
    raw = [F.try_element_at(F.col("_fields"), F.lit(i)) for i in range(1, width + 1)]
    values = {f"f{i}": F.when(good & (field != "") if empty_as_null else good, T.decode_field(field))
              for i, field in enumerate(raw, start=1)}
    return with_computed(staged, reason=reason, **values).drop("_fields")


def cast_to_schema(bound: DataFrame, schema: StructType, fields: list[str] | None = None) -> DataFrame:
    """Add one typed column per field of ``schema`` from the text columns ``fields``
    (default ``f1``..``fN``), a ``_failed_<name>`` flag per column and ``cast_error``.

    All new columns are computed from the text at once, so the text may live in
    columns of the same names as the typed ones. Each value is converted once; its flag is taken from the result.
    """
    fields = fields or [f"f{i}" for i in range(1, len(schema.fields) + 1)]
    values, new = {}, {}
    for target, source in zip(schema.fields, fields):
        text, value = F.col(f"`{source}`"), f"_typed_{target.name}"
        values[value] = T.convert_text(text, target.dataType)[0]
        new[target.name] = F.col(f"`{value}`")
        new[f"_failed_{target.name}"] = T.not_converted(text, new[target.name])
    kept = [F.col(f"`{c}`") for c in bound.columns if c not in new]
    typed = with_computed(bound, **values).select(*kept, *[column.alias(name) for name, column in new.items()])
    flags = [F.col(f"`_failed_{f.name}`") for f in schema.fields]
    return typed.withColumn("cast_error", reduce(lambda a, b: a | b, flags, F.lit(False)))


def cast_fields(bound: DataFrame, id_col: str = "f1", desc_col: str = "f2", type_col: str = "f3",
                amt_col: str = "f4") -> DataFrame:
    """The loss-event columns and ``cast_error`` from four text fields (see :func:`cast_to_schema`)."""
    return cast_to_schema(bound, LOSS_EVENT, [id_col, desc_col, type_col, amt_col])


def failure_reasons(schema: StructType) -> dict[str, str]:
    """Status name of a failed conversion per column: short names for the loss-event
    table, ``bad_<column>`` otherwise."""
    named = {"event_id": "bad_id", "event_loss_amt": "bad_amount"} if schema == LOSS_EVENT else {}
    return {f.name: named.get(f.name, f"bad_{f.name}") for f in schema.fields}


def classify(lines: DataFrame, schema: StructType = LOSS_EVENT) -> DataFrame:
    """Feed lines framed, bound by position and converted to ``schema``, with ``status``.

    ``status`` is 'ok', a line failure (blank, open_quote, too_few_fields) or the
    first column, in schema order, whose value does not convert.
    """
    return classify_framed(frame(lines), schema)


def classify_framed(framed: DataFrame, schema: StructType = LOSS_EVENT) -> DataFrame:
    """As :func:`classify` for text already in a ``framed`` column."""
    typed = cast_to_schema(bind_by_position(framed, len(schema.fields)), schema)
    reasons = failure_reasons(schema)
    failed = None
    for f in schema.fields:
        cond = F.col(f"`_failed_{f.name}`")
        failed = F.when(cond, reasons[f.name]) if failed is None else failed.when(cond, reasons[f.name])
    status = F.coalesce(F.col("reason"), failed, F.lit("ok"))
    return typed.withColumn("status", status).drop(*[f"_failed_{f.name}" for f in schema.fields])


def file_outcomes(classified: DataFrame) -> DataFrame:
    """Per file: line count, bad-line count and whether it loads (no bad line)."""
    return classified.groupBy("file_path").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("bad_lines"),
    ).withColumn("loadable", F.col("bad_lines") == 0)


def header_names(first_line: Column) -> Column:
    """Header names of a first line: split on commas, trimmed and upper-cased."""
    return F.transform(F.split(first_line, ",", -1), lambda x: F.upper(F.trim(x)))


def has_header(first_line: Column) -> Column:
    """True when the first line names exactly the four loss-event columns, in any order."""
    expected = F.array(*[F.lit(n) for n in sorted(FEED_HEADER_NAMES)])
    return F.array_sort(header_names(first_line)) == expected


def bind_by_header(lines: DataFrame, columns: list[str] = LOSS_COLUMNS) -> DataFrame:
    """Bind each file's later lines by the names in its own first line.

    Lines split on every comma (quotes are ordinary) after trailing empty fields are
    dropped. Names match ``columns`` ignoring case; a header with another name or a
    repeated one makes the whole file bad. A line longer than the header is bad;
    missing trailing fields are NULL. Returns ``file_path, line_no, line``, the columns as
    text, ``bad`` and ``bad_file``.
    """
    framed = frame(lines)
    heads = file_heads(lines).select(
        "file_path", "first_line_no",
        F.transform(T.split_plain(F.col("first_line")), lambda x: F.lower(x)).alias("_names"))
    known = F.array(*[F.lit(c.lower()) for c in columns])
    heads = heads.withColumn(
        "_bad_header",
        (F.size(F.array_except("_names", known)) > 0) | (F.size(F.array_distinct("_names")) != F.size("_names")))
    data = (framed.join(broadcast_if_small(heads), "file_path")
            .where(F.col("line_no") != F.col("first_line_no")))
    data = data.withColumn("_fields", T.split_plain(F.col("framed")))
    data = data.withColumn("bad_file", F.col("_bad_header"))
    data = data.withColumn("bad", F.col("_bad_header") | (F.size("_fields") > F.size("_names")))
    out = [F.col("file_path"), F.col("line_no"), F.col("line")]
    for name in columns:
        pos = F.array_position(F.col("_names"), name.lower()).cast("int")
        value = F.when(~F.col("bad") & (pos > 0), F.try_element_at(F.col("_fields"), pos))
        out.append(value.alias(name))
    return data.select(*out, "bad", "bad_file")
