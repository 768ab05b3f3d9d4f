"""Reports over the stored loss-event table: conflicts, duplicates, totals, ranks, bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.operators.formatting import to_lines
from loadex.schemas import LOSS_COLUMNS
from loadex.sources.datasets import load

TOP_LOSSES = 100


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids stored with more than one different row, with their amount range."""
    events = load(spark, data_dir, "loss_events").where(F.col("event_id").isNotNull())
    # one row per distinct version first, so a heavily repeated id costs one row per version
    versions = events.groupBy(*LOSS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("event_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("event_loss_amt").alias("min_amt"), F.max("event_loss_amt").alias("max_amt"))
        .where(F.col("versions") >= 2))


def loss_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct stored loss event; NULLs compare equal, text exactly."""
    return load(spark, data_dir, "loss_events").select(*LOSS_COLUMNS).distinct()


def type_group(event_type: Column) -> Column:
    """The event type without surrounding white space, in upper case; NULL for an empty one."""
    norm = F.upper(F.regexp_replace(event_type, r"^\s+|\s+$", ""))
    return F.when(norm != "", norm)


def loss_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact summed amount and missing amounts per normalised event type."""
    events = load(spark, data_dir, "loss_events")
    return events.groupBy(type_group(F.col("event_type")).alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("event_loss_amt").cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amt"),
        F.count(F.when(F.col("event_loss_amt").isNull(), 1)).alias("missing_amt"))


def top_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest distinct stored losses, ranked 1 to 100.

    A top-k: each task keeps its own best rows before one small final sort.
    """
    distinct = (load(spark, data_dir, "loss_events").where(F.col("event_loss_amt").isNotNull())
                .select(*LOSS_COLUMNS).distinct())
    order = [F.col("event_loss_amt").desc_nulls_last(), F.col("event_id").asc_nulls_last(),
             F.col("event_type").asc_nulls_last(), F.col("event_desc").asc_nulls_last()]
    top = distinct.orderBy(*order).limit(TOP_LOSSES)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *LOSS_COLUMNS)


def loss_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact total of stored amounts by sign and number of integer digits."""
    amt = F.col("event_loss_amt")
    sign = F.when(amt > 0, "loss").when(amt < 0, "recovery").otherwise("zero")
    whole = F.floor(F.abs(amt)).cast("decimal(18,0)")
    digits = F.when(whole < 1, F.lit(0)).otherwise(F.length(whole.cast("string"))).cast("int")
    return (load(spark, data_dir, "loss_events").where(amt.isNotNull())
            .groupBy(sign.alias("sign"), digits.alias("digits"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(amt.cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amt")))


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def loss_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of positive stored amounts (rank error below 0.1% of rows)."""
    amt = F.col("event_loss_amt")
    values = (load(spark, data_dir, "loss_events").where(amt > 0)
              .agg(F.percentile_approx(amt, QUANTILES, 100000).alias("v")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("decimal(18,2)").alias("value"))


EVENT_ID_CONFLICTS_SQL = """
WITH v AS (
  SELECT event_id, event_desc, event_type, event_loss_amt, count(*) AS n
  FROM loss_events WHERE event_id IS NOT NULL
  GROUP BY ALL)
SELECT event_id, sum(n)::BIGINT AS rows, count(*) AS versions,
       min(event_loss_amt) AS min_amt, max(event_loss_amt) AS max_amt
FROM v GROUP BY event_id HAVING count(*) >= 2
"""

LOSS_EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, event_desc, event_type, event_loss_amt FROM loss_events
"""

LOSS_TOTALS_BY_TYPE_SQL = """
WITH t AS (
  SELECT nullif(upper(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS event_type,
         event_loss_amt
  FROM loss_events)
SELECT event_type, count(*) AS events, CAST(sum(event_loss_amt) AS DECIMAL(28,2)) AS total_amt,
       count(*) FILTER (WHERE event_loss_amt IS NULL) AS missing_amt
FROM t GROUP BY event_type
"""

TOP_LOSSES_SQL = """
WITH d AS (SELECT DISTINCT event_id, event_desc, event_type, event_loss_amt
           FROM loss_events WHERE event_loss_amt IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY event_loss_amt DESC NULLS LAST, event_id ASC NULLS LAST,
         event_type COLLATE "C" ASC NULLS LAST, event_desc COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank,
       event_id, event_desc, event_type, event_loss_amt
FROM d
ORDER BY rank LIMIT 100
"""

LOSS_AMOUNT_BANDS_SQL = """
WITH t AS (
  SELECT CASE WHEN event_loss_amt > 0 THEN 'loss' WHEN event_loss_amt < 0 THEN 'recovery' ELSE 'zero' END AS sign,
         CAST(CASE WHEN abs(event_loss_amt) < 1 THEN 0
                   ELSE length(CAST(CAST(floor(abs(event_loss_amt)) AS DECIMAL(18,0)) AS VARCHAR)) END AS INTEGER) AS digits,
         event_loss_amt
  FROM loss_events WHERE event_loss_amt IS NOT NULL)
SELECT sign, digits, count(*) AS events, CAST(sum(event_loss_amt) AS DECIMAL(28,2)) AS total_amt
FROM t GROUP BY sign, digits
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "loss_events").select(*LOSS_COLUMNS)


def rows_to_lines_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored loss event as one plain comma-joined line, NULL printed as null."""
    return to_lines(_events(spark, data_dir), "plain")


def rows_to_lines_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored loss event as one RFC 4180 record that reads back to the same values."""
    return to_lines(_events(spark, data_dir), "quoted")


ROWS_TO_LINES_PLAIN_SQL = """
SELECT coalesce(CAST(event_id AS VARCHAR), 'null') || ',' || coalesce(event_desc, 'null') || ',' ||
       coalesce(event_type, 'null') || ',' || coalesce(CAST(event_loss_amt AS VARCHAR), 'null') AS line
FROM loss_events
"""

ROWS_TO_LINES_QUOTED_SQL = """
SELECT concat_ws(',',
  coalesce(CAST(event_id AS VARCHAR), ''),
  CASE WHEN event_desc IS NULL THEN '' WHEN event_desc = '' OR regexp_matches(event_desc, '[,"\r\n]')
       THEN '"' || replace(event_desc, '"', '""') || '"' ELSE event_desc END,
  CASE WHEN event_type IS NULL THEN '' WHEN event_type = '' OR regexp_matches(event_type, '[,"\r\n]')
       THEN '"' || replace(event_type, '"', '""') || '"' ELSE event_type END,
  coalesce(CAST(event_loss_amt AS VARCHAR), '')) AS line
FROM loss_events
"""
