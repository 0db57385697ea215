"""CSV history exports: parsing bodies by hand-written cases, and an exact write/read round trip."""

import pytest
from pyspark.sql import functions as F

from recurra.plans import ingest_jobs
from recurra.sources import csv_history
from recurra.sources.tables import expense_history
from tests.conftest import assert_same_rows, folder, spark_rows

HEADER = ",id,amount,category,date,description,monthly,yearMonth,user"

# Made-up export bodies: quoting, embedded line breaks, doubled quotes, kept zeros and texts.
BODIES = [
    (1, HEADER + "\n"
        '0,000001234,9.5,FOOD,20200105,"pane, latte",True,202001,anna\n'
        '1,abc,,,20200106,"riga uno\nriga due",False,,bob\n'
        '2,x7,"12",SALUTE,2020-01-07,"il ""dottore""",,202001,carla\n'
        '3,NA,notanumber, CASA ,20200108,NA,,,null\n'
        '4,e1,-3.25,AUTO,20200109,"",True,202001,dario\n'),
    (2, HEADER + "\n"),
    (3, HEADER),
    (4, HEADER + "\r\n" '7,z,1.0,XMAS,20201224,"a,b",False,202012,eva\r\n'),
]

EXPECTED = [
    (1, 1, 0, "000001234", 9.5, "FOOD", "20200105", "pane, latte", True, 202001, "anna"),
    (1, 2, 1, "abc", None, None, "20200106", "riga uno\nriga due", False, None, "bob"),
    (1, 3, 2, "x7", 12.0, "SALUTE", "2020-01-07", 'il "dottore"', None, 202001, "carla"),
    (1, 4, 3, "NA", None, " CASA ", "20200108", "NA", None, None, "null"),
    (1, 5, 4, "e1", -3.25, "AUTO", "20200109", "", True, 202001, "dario"),
    (4, 1, 7, "z", 1.0, "XMAS", "20201224", "a,b", False, 202012, "eva"),
]

COLUMNS = ["file_id", "record", "row_index", "id", "amount", "category", "date", "description",
           "monthly", "year_month", "user"]


def test_parse_bodies_hand_cases(spark):
    files = spark.createDataFrame(BODIES, "file_id BIGINT, body STRING")
    out = csv_history.parse_bodies(files)
    assert out.columns == COLUMNS
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(EXPECTED)


def test_header_only_bodies_give_no_rows(spark):
    files = spark.createDataFrame([(9, HEADER), (10, HEADER + "\n")], "file_id BIGINT, body STRING")
    assert csv_history.parse_bodies(files).count() == 0


def _without_nan(rows):
    # NaN amounts may come back as null: the only change the export format allows.
    return [(r[0], None if r[1] == "nan" else r[1], *r[2:]) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_roundtrip_is_exact(spark, scale):
    f = folder(scale)
    back = ingest_jobs.csv_roundtrip(spark, f)
    stored = expense_history(spark, f)
    assert back.schema == stored.schema
    cols = stored.columns
    want = _without_nan(spark_rows(stored, cols))
    assert_same_rows(_without_nan(spark_rows(back, cols)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_history_scan_counts_every_record(spark, scale):
    # Every stored body is parsed without loss: records equal the rows a CSV reader finds.
    import csv
    import io
    f = folder(scale)
    bodies = spark.read.parquet(f"{f}/history_files.parquet").select("file_id", "body").collect()
    want = {}
    for r in bodies:
        recs = list(csv.reader(io.StringIO(r["body"], newline="")))
        want[r["file_id"]] = max(len([x for x in recs if x]) - 1, 0)
    got = {r["file_id"]: r["n"] for r in ingest_jobs.csv_history_scan(spark, f)
           .groupBy("file_id").agg(F.max("record").alias("n")).collect()}
    assert {k: v for k, v in want.items() if v} == got
