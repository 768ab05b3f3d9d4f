"""Reports over the raw feed: line validity, per-file profiles, copies and id coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.functions import csvtext as T
from loadex.operators import feed as FD
from loadex.operators.joins import broadcast_if_small
from loadex.operators.positions import positions_within
from loadex.schemas import INGESTION, LOSS_COLUMNS
from loadex.session import scratch_root
from loadex.sources.datasets import load


def csv_bind_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line split as quoted CSV into four text fields, with a bad-line flag."""
    bound = FD.bind_by_position(FD.frame(load(spark, data_dir, "feed_lines")))
    return bound.select("file_path", "line_no", "f1", "f2", "f3", "f4",
                        F.col("reason").isNotNull().alias("bad"))


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good position-bound lines converted to the loss-event types, flagging failed values."""
    typed = FD.cast_fields(FD.bind_by_position(FD.frame(load(spark, data_dir, "feed_lines"))))
    return typed.where(F.col("reason").isNull()).select("file_path", "line_no", *LOSS_COLUMNS, "cast_error")


def feed_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed line's status under positional loading: 'ok' or the first failing reason."""
    return FD.classify(load(spark, data_dir, "feed_lines")).select("file_path", "line_no", "status")


def feed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: line counts, blank and bad lines, header presence, CRLF endings, loadability.

    One partial aggregate over the classified lines; the first line (for the header
    test) is picked in the same pass.
    """
    lines = load(spark, data_dir, "feed_lines")
    per_file = FD.classify(lines).groupBy("file_path").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("bad_lines"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.min_by("line", "line_no").alias("_first"))
    first = T.strip_cr(T.strip_bom(F.col("_first")))
    return per_file.select(
        "file_path", "received_at", "lines", "blank_lines", "bad_lines", FD.has_header(first).alias("has_header"),
        "crlf", (F.col("bad_lines") == 0).alias("loadable"))


def header_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headed feed files counted by the column order their header declares."""
    heads = FD.file_heads(load(spark, data_dir, "feed_lines"))
    headed = heads.where(FD.has_header(F.col("first_line")))
    layout = F.array_join(FD.header_names(F.col("first_line")), ",")
    return headed.groupBy(layout.alias("layout")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))


def repeated_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank line texts (framing removed) occurring more than once across the feed."""
    lines = load(spark, data_dir, "feed_lines")
    text = T.strip_cr(T.strip_bom(F.col("line")))
    per_file = (lines.select("file_path", text.alias("text")).where(F.col("text") != "")
                .groupBy("text", "file_path").agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("text").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
            .where(F.col("occurrences") >= 2)
            .select(F.col("text").alias("line"), "occurrences", "files"))


def _content_groups(files: DataFrame, sig_a: Column, sig_b: Column) -> DataFrame:
    """Files grouped by line count and two hash sums; groups of one are dropped."""
    sigs = files.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sig_a.cast("decimal(20,0)")).alias("_s1"),
        F.sum(sig_b.cast("decimal(20,0)")).alias("_s2"), F.max("received_at").alias("received_at"))
    groups = sigs.groupBy("lines", "_s1", "_s2").agg(
        F.min_by("file_path", F.struct("received_at", "file_path")).alias("original_path"),
        F.count(F.lit(1)).alias("_members"))
    return sigs.join(groups.where(F.col("_members") > 1), ["lines", "_s1", "_s2"])


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files whose whole content equals an earlier file's; names that original."""
    return resent_files(load(spark, data_dir, "feed_lines"))


def resent_files(lines: DataFrame) -> DataFrame:
    """``file_path``, ``original_path`` and ``lines`` of every file that repeats an earlier one.

    Three narrowing steps, so the cost follows the resent data, not the whole feed:
    files with equal line counts and equal multisets of lines (order-free hash sums,
    one partial aggregate, no sort); among those, equal sequences (hash sums over
    position and line, positions numbered chunk by chunk); finally each candidate is
    compared line by line with its original.
    """
    scratch_root(lines.sparkSession)
    lines = lines.select("file_path", "line_no", "line", "received_at")
    same_lines = _content_groups(lines, F.xxhash64(F.lit("bag-a"), "line"), F.xxhash64(F.lit("bag-b"), "line"))
    maybe = broadcast_if_small(same_lines.select("file_path"))
    subset = lines.join(maybe, "file_path", "left_semi")
    positioned = positions_within(subset, "file_path", "line_no").persist()
    same_order = _content_groups(positioned, F.xxhash64(F.lit("seq-a"), "pos", "line"),
                                 F.xxhash64(F.lit("seq-b"), "line", "pos"))
    candidates = (same_order.where(F.col("file_path") != F.col("original_path"))
                  .select("file_path", "original_path", "lines")).checkpoint()
    copy = positioned.join(broadcast_if_small(candidates.select("file_path", "original_path")), "file_path")
    orig = positioned.select(F.col("file_path").alias("original_path"), "pos", F.col("line").alias("_orig_line"))
    differing = (copy.join(orig, ["original_path", "pos"], "left")
                 .where(~F.col("line").eqNullSafe(F.col("_orig_line")))
                 .select("file_path").distinct())
    return candidates.join(differing, "file_path", "left_anti")


def _feed_ids(lines: DataFrame) -> DataFrame:
    """event_id of every good positional line that converts to a non-NULL BIGINT."""
    typed = FD.cast_fields(FD.bind_by_position(FD.frame(lines)))
    return typed.where(F.col("reason").isNull() & F.col("event_id").isNotNull()).select("event_id")


def feed_vs_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event id of the feed or the table: feed_only, both or table_only."""
    feed = _feed_ids(load(spark, data_dir, "feed_lines")).distinct().withColumn("_f", F.lit(True))
    stored = (load(spark, data_dir, "loss_events").where(F.col("event_id").isNotNull())
              .select("event_id").distinct().withColumn("_t", F.lit(True)))
    side = (F.when(F.col("_f") & F.col("_t"), "both").when(F.col("_f"), "feed_only").otherwise("table_only"))
    return feed.join(stored, "event_id", "full").select("event_id", side.alias("side"))


def type_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event-type label of the feed's good lines and of the table, with counts."""
    bound = FD.bind_by_position(FD.frame(load(spark, data_dir, "feed_lines")))
    feed = (bound.where(F.col("reason").isNull()).groupBy(F.col("f3").alias("label"))
            .agg(F.count(F.lit(1)).alias("feed_rows")).withColumn("table_rows", F.lit(0).cast("bigint")))
    table = (load(spark, data_dir, "loss_events").groupBy(F.col("event_type").alias("label"))
             .agg(F.count(F.lit(1)).alias("table_rows")).withColumn("feed_rows", F.lit(0).cast("bigint")))
    both = feed.unionByName(table)
    return both.groupBy("label").agg(F.sum("feed_rows").alias("feed_rows"), F.sum("table_rows").alias("table_rows"))


# Sketch size of distinct counts: 2^16 buckets, a relative standard error near 0.4%.
HLL_LG_K = 16


def distinct_event_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct event ids: table and feed together, and table alone.

    Each task builds a mergeable sketch, so the estimate costs one small row per task.
    """
    stored = load(spark, data_dir, "loss_events").where(F.col("event_id").isNotNull()).select(
        "event_id", F.lit(True).alias("stored"))
    feed = _feed_ids(load(spark, data_dir, "feed_lines")).select("event_id", F.lit(False).alias("stored"))
    return stored.unionByName(feed).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", HLL_LG_K)).alias("distinct_ids"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("stored"), F.col("event_id")), HLL_LG_K))
        .alias("stored_ids"))


def unlogged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files with no ingest run in the run log: what a restart still has to load."""
    heads = FD.file_heads(load(spark, data_dir, "feed_lines"))
    logged = (load(spark, data_dir, "run_log").where(F.col("job_type") == INGESTION)
              .select(F.col("source_path").alias("file_path")).distinct())
    return heads.join(logged, "file_path", "left_anti").select("file_path", "received_at", "lines")


def csv_bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's later lines bound by the names in its first line, plain comma split."""
    return FD.bind_by_header(load(spark, data_dir, "feed_lines")).drop("bad_file", "line")


REPEATED_FEED_LINES_SQL = """
WITH t AS (
  SELECT file_path, regexp_replace(regexp_replace(line, '^﻿', ''), '\r$', '') AS line
  FROM feed_lines)
SELECT line, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM t WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

UNLOGGED_FILES_SQL = """
SELECT file_path, max(received_at) AS received_at, count(*) AS lines
FROM feed_lines
WHERE file_path NOT IN (SELECT source_path FROM run_log WHERE job_type = 'DATA INGESTION')
GROUP BY file_path
"""


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that landed after the business date in their path (``.../YYYY/MM/DD/...``).

    One row per file whose path holds a date: that date, the arrival time and the
    whole days between the path date and the UTC arrival date (positive when late).
    """
    heads = FD.file_heads(load(spark, data_dir, "feed_lines"))
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    dated = heads.select("file_path", FD.path_date(F.col("file_path")).alias("path_date"), "received_at", arrival_day.alias("_day"))
    return dated.where(F.col("path_date").isNotNull()).select(
        "file_path", "path_date", "received_at", F.datediff("_day", "path_date").alias("days_late"))


def feed_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: files, lines, files that would load, and bad lines."""
    outcomes = FD.file_outcomes(FD.classify(load(spark, data_dir, "feed_lines")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    return outcomes.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
        F.count(F.when(F.col("loadable"), 1)).alias("loadable_files"), F.sum("bad_lines").alias("bad_lines"))


def feed_line_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records broken over two physical lines, rejoined and checked.

    Candidates are consecutive lines of a file (by position) that each hold an odd
    number of quotes once escaped quotes (\\") are set aside: the first leaves a
    quoted value open, the second closes it. Each pair is rejoined with a line break
    and classified by the positional rules. One row per pair: file path, both line
    numbers, the rejoined record and its status ('ok' when the repair yields a
    loadable record). Work is per line and per pair; no run of lines is gathered.
    """
    lines = FD.frame(load(spark, data_dir, "feed_lines"))
    odd = (F.length(F.regexp_replace("framed", r'\\"|[^"]', "")) % 2) == 1
    marked = lines.select("file_path", "line_no", "framed", odd.alias("_odd"))
    # positions only in files that have an odd line at all
    with_odd = broadcast_if_small(marked.where("_odd").select("file_path").distinct())
    positioned = positions_within(marked.join(with_odd, "file_path", "left_semi"), "file_path", "line_no")
    a = positioned.where("_odd").select("file_path", F.col("line_no").alias("first_line_no"),
                                        F.col("framed").alias("_a"), (F.col("pos") + 1).alias("_next"))
    b = positioned.where("_odd").select("file_path", F.col("line_no").alias("second_line_no"),
                                        F.col("framed").alias("_b"), F.col("pos").alias("_next"))
    pairs = a.join(b, ["file_path", "_next"]).select(
        "file_path", "first_line_no", "second_line_no", F.concat_ws("\n", "_a", "_b").alias("framed"))
    checked = FD.classify_framed(pairs)
    return checked.select("file_path", "first_line_no", "second_line_no", F.col("framed").alias("record"),
                          "status")


LATE_FEED_FILES_SQL = """
WITH f AS (SELECT file_path, max(received_at) AS received_at FROM feed_lines GROUP BY file_path),
d AS (SELECT file_path, received_at,
             try_strptime(regexp_extract(file_path, '/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d')::DATE AS path_date
      FROM f)
SELECT file_path, path_date, received_at,
       CAST(date_diff('day', path_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS days_late
FROM d WHERE path_date IS NOT NULL
"""


HEADER_LAYOUT_CENSUS_SQL = """
WITH f AS (
  SELECT file_path, count(*) AS lines,
         regexp_replace(regexp_replace(arg_min(line, line_no), '^﻿', ''), '\r$', '') AS first_line
  FROM feed_lines GROUP BY file_path),
h AS (SELECT file_path, lines, list_transform(string_split(first_line, ','), lambda x: upper(trim(x))) AS names FROM f)
SELECT array_to_string(names, ',') AS layout, count(*) AS files, sum(lines)::BIGINT AS lines
FROM h WHERE list_sort(names) = ['EVENT_DESC', 'EVENT_ID', 'EVENT_LOSS_AMT', 'EVENT_TYPE']
GROUP BY 1
"""


# Positional parse in DuckDB: framing, quoted-field check and split, decoding, typed values.
POSITIONAL_PARSE_SQL = r"""
WITH f AS (
  SELECT file_path, line_no, line,
         line_no = min(line_no) OVER (PARTITION BY file_path) AS is_first
  FROM feed_lines),
fr AS (
  SELECT file_path, line_no,
         regexp_replace(CASE WHEN is_first THEN regexp_replace(line, '^﻿', '') ELSE line END, '\r$', '')
           AS framed
  FROM f),
p AS (
  SELECT file_path, line_no, framed,
         regexp_full_match(framed,
           '(?:"(?:[^"\\]|""|\\"|\\)*"|[^,"]*)(?:,(?:"(?:[^"\\]|""|\\"|\\)*"|[^,"]*))*') AS okq,
         regexp_extract_all(',' || framed, ',("(?:[^"\\]|""|\\"|\\)*"|[^,"]*)', 1) AS fields
  FROM fr),
b AS (
  SELECT file_path, line_no,
         CASE WHEN framed = '' THEN 'blank' WHEN NOT okq THEN 'open_quote'
              WHEN len(fields) < 4 THEN 'too_few_fields' END AS reason,
         list_transform(fields[1:4], lambda x: CASE WHEN starts_with(x, '"')
                                                    THEN regexp_replace(x[2:-2], '""|\\"', '"', 'g')
                                                    ELSE x END) AS v
  FROM p),
t AS (
  SELECT file_path, line_no, reason,
         CASE WHEN reason IS NULL THEN v[1] END AS f1, CASE WHEN reason IS NULL THEN v[2] END AS f2,
         CASE WHEN reason IS NULL THEN v[3] END AS f3, CASE WHEN reason IS NULL THEN v[4] END AS f4
  FROM b),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(f1, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f1) AS BIGINT) END AS event_id,
         CASE WHEN regexp_full_match(f4, ' *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *')
              THEN TRY_CAST(trim(f4) AS DECIMAL(18,2)) END AS event_loss_amt
  FROM t),
s AS (
  SELECT *,
         coalesce(f1 <> '' AND event_id IS NULL, false) AS id_failed,
         coalesce(f4 <> '' AND event_loss_amt IS NULL, false) AS amt_failed
  FROM c)
"""

FEED_LINE_VALIDATION_SQL = POSITIONAL_PARSE_SQL + """
SELECT file_path, line_no,
       coalesce(reason, CASE WHEN id_failed THEN 'bad_id' WHEN amt_failed THEN 'bad_amount' END, 'ok') AS status
FROM s
"""

CSV_BIND_BY_POSITION_SQL = POSITIONAL_PARSE_SQL + """
SELECT file_path, line_no, f1, f2, f3, f4, reason IS NOT NULL AS bad FROM s
"""

CAST_TO_SCHEMA_SQL = POSITIONAL_PARSE_SQL + """
SELECT file_path, line_no, event_id, f2 AS event_desc, f3 AS event_type, event_loss_amt,
       id_failed OR amt_failed AS cast_error
FROM s WHERE reason IS NULL
"""

_STATUS = "coalesce(reason, CASE WHEN id_failed THEN 'bad_id' WHEN amt_failed THEN 'bad_amount' END, 'ok')"

FEED_VS_TABLE_DIFF_SQL = POSITIONAL_PARSE_SQL + """
, fi AS (SELECT DISTINCT event_id FROM s WHERE reason IS NULL AND event_id IS NOT NULL),
ti AS (SELECT DISTINCT event_id FROM loss_events WHERE event_id IS NOT NULL)
SELECT coalesce(fi.event_id, ti.event_id) AS event_id,
       CASE WHEN fi.event_id IS NOT NULL AND ti.event_id IS NOT NULL THEN 'both'
            WHEN fi.event_id IS NOT NULL THEN 'feed_only' ELSE 'table_only' END AS side
FROM fi FULL OUTER JOIN ti ON fi.event_id = ti.event_id
"""

TYPE_LABEL_CENSUS_SQL = POSITIONAL_PARSE_SQL + """
, fl AS (SELECT f3 AS label, count(*) AS n FROM s WHERE reason IS NULL GROUP BY f3),
tl AS (SELECT event_type AS label, count(*) AS n FROM loss_events GROUP BY event_type)
SELECT coalesce(fl.label, tl.label) AS label, coalesce(fl.n, 0) AS feed_rows, coalesce(tl.n, 0) AS table_rows
FROM fl FULL OUTER JOIN tl ON fl.label IS NOT DISTINCT FROM tl.label
"""

FEED_FILE_PROFILE_SQL = POSITIONAL_PARSE_SQL + f"""
, st AS (SELECT s.file_path, s.line_no, {_STATUS} AS status, f.line, f.is_first
         FROM s JOIN f ON s.file_path = f.file_path AND s.line_no = f.line_no),
arr AS (SELECT file_path, max(received_at) AS received_at FROM feed_lines GROUP BY file_path),
agg AS (
  SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE status = 'blank') AS blank_lines,
         count(*) FILTER (WHERE status <> 'ok') AS bad_lines, bool_and(ends_with(line, chr(13))) AS crlf,
         regexp_replace(regexp_replace(arg_min(line, line_no), '^﻿', ''), '\\r$', '') AS first_line
  FROM st GROUP BY file_path)
SELECT agg.file_path, arr.received_at, lines, blank_lines, bad_lines,
       list_sort(list_transform(string_split(first_line, ','), lambda x: upper(trim(x))))
         = ['EVENT_DESC', 'EVENT_ID', 'EVENT_LOSS_AMT', 'EVENT_TYPE'] AS has_header,
       crlf, bad_lines = 0 AS loadable
FROM agg JOIN arr ON agg.file_path = arr.file_path
"""

FEED_DAILY_INTAKE_SQL = POSITIONAL_PARSE_SQL + f"""
, per_file AS (
  SELECT s.file_path, count(*) AS lines, count(*) FILTER (WHERE {_STATUS} <> 'ok') AS bad_lines
  FROM s GROUP BY s.file_path),
arr AS (SELECT file_path, max(received_at) AS received_at FROM feed_lines GROUP BY file_path)
SELECT CAST(timezone('UTC', arr.received_at) AS DATE) AS day, count(*) AS files, sum(lines)::BIGINT AS lines,
       count(*) FILTER (WHERE bad_lines = 0) AS loadable_files, sum(bad_lines)::BIGINT AS bad_lines
FROM per_file JOIN arr ON per_file.file_path = arr.file_path
GROUP BY 1
"""

RESENT_FILE_DETECTION_SQL = """
WITH c AS (
  SELECT file_path, max(received_at) AS received_at, count(*) AS lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM feed_lines GROUP BY file_path),
o AS (SELECT content, lines, arg_min(file_path, (received_at, file_path COLLATE "C")) AS original_path
      FROM c GROUP BY content, lines)
SELECT c.file_path, o.original_path, c.lines
FROM c JOIN o ON c.content = o.content AND c.lines = o.lines
WHERE c.file_path <> o.original_path
"""

# Binding by each file's header line in DuckDB: plain comma split, trailing empty fields dropped.
HEADER_BIND_SQL = r"""
WITH f AS (
  SELECT file_path, line_no, line,
         line_no = min(line_no) OVER (PARTITION BY file_path) AS is_first
  FROM feed_lines),
fr AS (
  SELECT file_path, line_no, is_first,
         regexp_replace(regexp_replace(CASE WHEN is_first THEN regexp_replace(line, '^﻿', '') ELSE line END,
                                       '\r$', ''), ',+$', '') AS t
  FROM f),
sp AS (SELECT *, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS fields FROM fr),
h AS (
  SELECT file_path, list_transform(fields, lambda x: lower(x)) AS names FROM sp WHERE is_first),
hb AS (
  SELECT file_path, names,
         len(list_filter(names, lambda n: n NOT IN ('event_id', 'event_desc', 'event_type', 'event_loss_amt'))) > 0
           OR len(list_distinct(names)) <> len(names) AS bad_file
  FROM h),
d AS (
  SELECT sp.file_path, sp.line_no, sp.fields, hb.names, hb.bad_file,
         hb.bad_file OR len(sp.fields) > len(hb.names) AS bad
  FROM sp JOIN hb ON sp.file_path = hb.file_path WHERE NOT sp.is_first),
bound AS (
  SELECT file_path, line_no, bad, bad_file,
         CASE WHEN NOT bad AND list_position(names, 'event_id') > 0 THEN fields[list_position(names, 'event_id')] END
           AS event_id,
         CASE WHEN NOT bad AND list_position(names, 'event_desc') > 0
              THEN fields[list_position(names, 'event_desc')] END AS event_desc,
         CASE WHEN NOT bad AND list_position(names, 'event_type') > 0
              THEN fields[list_position(names, 'event_type')] END AS event_type,
         CASE WHEN NOT bad AND list_position(names, 'event_loss_amt') > 0
              THEN fields[list_position(names, 'event_loss_amt')] END AS event_loss_amt
  FROM d)
"""

CSV_BIND_BY_HEADER_SQL = HEADER_BIND_SQL + """
SELECT file_path, line_no, event_id, event_desc, event_type, event_loss_amt, bad FROM bound
"""
