import datetime as dt
import os
import tempfile
from dataclasses import dataclass

from pyspark.sql import Window
from pyspark.sql import functions as F
from streamlens.plans.company import company_report
from streamlens.plans.log import LINE_BITS, publish_feed, read_log

from .conftest import rows_of

BASE = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _feed(spark):
    # Made-up feed records: valid lines, a header, a short line, an unclosed quote, several lines per record.
    lines = [
        "1,C1,d,b,1310,THEFT,x",
        "2,C2,d,b,0810,THEFT,x\nID,Case Number,Date,Block,IUCR\n3,C3,d,b,0810,ASSAULT,x",
        "4,C4,d,b",
        '5,C5,d,"b, with comma",1320 ,ARSON,x',
        '6,C6,"open,d,b,1310,X,x',
        "",
        "7,C7,d,b,1310,THEFT,x\n\n",
    ] + [f"{i},C{i},d,b,0810,THEFT,x" for i in range(8, 31)]
    return spark.createDataFrame([(i, BASE + dt.timedelta(seconds=i), t) for i, t in enumerate(lines)],
                                 "feed_seq long, arrived_at timestamp, line string")


def test_publish_keeps_every_line_and_orders_each_shard(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp()
    publish_feed(feed, f"{root}/log", f"{root}/quarantine", shards=3, batch_size=10)
    log = read_log(spark, f"{root}/log")
    assert log.count() == 28
    assert log.groupBy("partition_key").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    assert log.groupBy("shard", "seq").count().filter("count > 1").count() == 0
    pos = log.select("shard", F.shiftright("seq", LINE_BITS).alias("f"),
                     F.col("seq").bitwiseAND((1 << LINE_BITS) - 1).alias("l"), "seq")
    w = Window.partitionBy("shard").orderBy("seq")
    assert pos.withColumn("pf", F.lag("f").over(w)).filter(F.col("pf") > F.col("f")).count() == 0
    keys = {r.partition_key for r in log.select("partition_key").distinct().collect()}
    assert "1320 " in keys
    groups = spark.read.parquet(f"{root}/log").groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("batch_no").collect()
    assert [g.n for g in groups] == [10, 10, 8]
    assert all(a.last < b.first for a, b in zip(groups, groups[1:]))
    assert spark.read.parquet(f"{root}/quarantine").count() == 2


def test_company_report_from_json_lines(spark):
    folder = tempfile.mkdtemp()
    # Made-up company lines: quoted, bare, blank-led, null and absent supervisors; bad and empty lines.
    lines = ['{"Name": "A", "No_Of_Supervisors": "9", "No_Of_Employees": 90}',
             '{"Name": "B", "No_Of_Supervisors": 10, "No_Of_Employees": 100}',
             '{"Name": "C", "No_Of_Supervisors": " 7"}',
             '{"Name": "D", "No_Of_Supervisors": null}',
             '{"Name": "E"}',
             '{"Name": "F", "No_Of_Supervisors": "9", "Address": {"Street": "x"}}',
             '{"Name": "G", "No_Of_Supervisors": "9"', '']
    with open(f"{folder}/companies.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = company_report(spark, f"{folder}/companies.json")
    assert got.columns == ["name", "supervisors", "employees", "sort_pos"]
    assert rows_of(got) == rows_of(spark.createDataFrame(
        [("A", "9", 90, 1), ("F", "9", None, 1), ("B", "10", 100, 3), ("C", " 7", None, 4),
         ("D", None, None, 5), ("E", None, None, 5)],
        "name string, supervisors string, employees long, sort_pos long"))


def test_company_lines_that_are_not_json(spark, capsys):
    # Made-up company lines: three that only look like JSON, and numbers of mixed kinds.
    folder = tempfile.mkdtemp()
    lines = ["{'Name': 'X'}", '{"Name": "Y"} garbage', '{"Name": NaN}', '{"Name": "Y"}, {"Name": "Z"}',
             '{"Name": "A", "No_Of_Supervisors": 7, "No_Of_Employees": "n/a"}', '{"Name": "B", "No_Of_Supervisors": 7.5}']
    with open(f"{folder}/companies.json", "w") as fh:
        fh.write("\n".join(lines))
    got = company_report(spark, f"{folder}/companies.json").collect()
    assert sorted((r.name, r.supervisors, r.employees) for r in got) == [("A", "7", None), ("B", "7.5", None)]
    assert "lines skipped as invalid: 4" in capsys.readouterr().err


def test_records_typed_by_a_class_keep_rows_with_bad_values(spark, tmp_path):
    from streamlens.sources.files import scan_records

    @dataclass
    class Reading:
        name: str
        at: dt.datetime
        on: bool
        size: int
        degrees: float

    # Made-up readings: a good one, one with only bad values, one with empty values.
    (tmp_path / "r.csv").write_text('a,02/29/2024 12:00:01 AM,TRUE,-7,1.50\n'
                                    '"",02/30/2024 01:00:00 PM,yes,3000000000,1.\n'
                                    'c,"","","",""\n')
    rows = [tuple(r) for r in scan_records(spark, str(tmp_path / "r.csv"), Reading)
            .withColumn("at", F.unix_seconds("at")).collect()]
    assert rows == [("a", 1709164801, True, -7, 1.5, []), ("", None, None, None, None, ["at", "on", "size", "degrees"]),
                    ("c", None, None, None, None, [])]
