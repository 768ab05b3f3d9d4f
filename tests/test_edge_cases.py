"""Small inputs that once loaded altered, incomplete or not at all."""

import pytest
from pyspark.sql import functions as F

from loadex.functions import csvtext as T
from loadex.functions.records import check_records
from loadex.session import Workspace
from loadex.sources import files as FS
from loadex.sources import tables as TB


def test_files_that_land_later_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,a,T,5\n2,b,T,5\n3,c,T,5\n")
    assert FS.read_feed(spark, str(tmp_path)).count() == 3
    (tmp_path / "b.csv").write_text("4,d,T,5\n")
    assert FS.read_feed(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize(("record", "reason"), [
    ('{"booleanField": true}', None), ('{"booleanField": true} junk', "not_json"), ('{"booleanField": true}] x', "not_json"),
    ('{"booleanField": true}, {}', "not_json"), ('{"bytesField": "YWJj\\n"}', "bad_bytes"), (None, "not_json")])
def test_record_is_one_whole_json_object(spark, record, reason):
    rows = spark.createDataFrame([(record,)], "record string")
    assert check_records(rows).first()["reason"] == reason


def test_balanced_quotes_inside_a_field_are_data(spark):
    row = spark.createDataFrame([('1,the "big" loss,T,5',)], "line string")
    got = row.select(T.well_quoted(F.col("line")), T.raw_fields(F.col("line"))).first()
    assert got[0] and got[1] == ["1", 'the "big" loss', "T", "5"]
    assert not spark.createDataFrame([('1,the "big loss,T,5',)], "line string").select(T.well_quoted(F.col("line"))).first()[0]


def test_only_one_final_carriage_return_is_framing(spark):
    row = spark.createDataFrame([("a\r\r",), ("a\r\n",)], "line string").select(T.strip_cr(F.col("line"))).collect()
    assert [r[0] for r in row] == ["a\r", "a\r\n"]


def test_page_walk_keeps_every_row_with_wide_columns(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), "id", F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    walked = TB.walk_pages(rows, "key", 1000)
    assert walked.agg(F.count_distinct("id"), F.max("page")).first()[:] == (200_000, 200)
    assert walked.groupBy("page").count().where("count != 1000").isEmpty()


def test_partitioned_table_is_not_replaced(spark):
    ws = Workspace(spark, "edge")
    spark.sql(f"CREATE TABLE {ws.table('p')} (a INT, b INT) USING parquet PARTITIONED BY (b)")
    with pytest.raises(ValueError, match="partitioned"):
        TB.write_table(spark.createDataFrame([(1, 1)], "a int, b int"), ws.table("p"), "truncate")
