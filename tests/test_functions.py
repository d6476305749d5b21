"""Column functions: ISO date parsing, id normal forms, CTR and UTC instants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions.dates import event_day, is_malformed_date, on_or_before, utc_instant, utc_literal
from vitrine.functions.ids import normal_form
from vitrine.functions.metrics import ctr

DATES = [
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-12-01 00:00:00", dt.date(2024, 12, 1)),
    ("2024-12-01T23:59:59", dt.date(2024, 12, 1)),
    ("2024-12-01 24:00:00", None),
    ("2024-12-01 23:59:60", None),
    ("2024-12-01 10:00", None),
    ("2024-12-01 10:00:00.123", None),
    (" 2024-12-01", None),
    ("2024-12-01 ", None),
    ("2024-1-01", None),
    ("20241201", None),
    ("2024/12/01", None),
    ("N/A", None),
    ("", None),
]


@pytest.mark.parametrize("text,day", DATES)
def test_event_day(spark, text, day):
    row = spark.createDataFrame([(text,)], "date STRING").select(
        event_day("date").alias("d"), is_malformed_date("date").alias("bad")
    ).first()
    assert row.d == day
    assert row.bad == (day is None)


def test_null_date_is_not_malformed(spark):
    row = spark.createDataFrame([(None,)], "date STRING").select(event_day("date"), is_malformed_date("date")).first()
    assert tuple(row) == (None, False)


def test_on_or_before_includes_the_whole_run_day(spark):
    df = spark.createDataFrame([("2024-12-01 23:59:59",), ("2024-12-02",), ("2024-11-30T00:00:00",)], "date STRING")
    assert sorted(r.date for r in df.where(on_or_before("date", "2024-12-01")).collect()) == [
        "2024-11-30T00:00:00",
        "2024-12-01 23:59:59",
    ]


def test_normal_form_trims_white_space_and_lower_cases(spark):
    df = spark.createDataFrame([(" ADV1\t",), ("adv1",), ("Adv 1",)], "id STRING")
    assert [r[0] for r in df.select(normal_form("id")).collect()] == ["adv1", "adv1", "adv 1"]


def test_ctr_is_null_without_impressions_and_may_exceed_one(spark):
    df = spark.createDataFrame([(3, 2), (1, 0), (0, 5)], "clicks BIGINT, impressions BIGINT")
    assert [r[0] for r in df.select(ctr()).collect()] == [1.5, None, 0.0]


def test_utc_instants_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.range(1).select(
            F.unix_seconds(utc_instant(F.lit(dt.date(2024, 12, 1)), 47)).alias("a"),
            F.unix_seconds(utc_literal(dt.datetime(2024, 12, 2, 23))).alias("b"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(dt.datetime(2024, 12, 2, 23, tzinfo=dt.timezone.utc).timestamp())
    assert (row.a, row.b) == (expected, expected)
