"""The JDBC ranking tables cast what a database returns to the ranking schema
and append with text ids; the JDBC calls themselves are replaced by fakes."""

import datetime as dt

from vitrine.operators import rankings as R
from vitrine.session import new_run_folder
from vitrine.sources import store as S


def test_jdbc_tables_read_cast_and_publish(spark, monkeypatch):
    # Made-up rows standing in for what a database returns (ints, timestamps).
    returned = spark.createDataFrame(
        [("a1", "007", 5, dt.datetime(2024, 12, 10))], "advertiser_id STRING, product_id STRING, views INT, date TIMESTAMP"
    )
    ctr_rows = spark.createDataFrame(
        [("a1", "p1", 1, 4, 0.25, dt.datetime(2024, 12, 10))],
        "advertiser_id STRING, product_id STRING, clicks INT, impressions INT, ctr DOUBLE, date TIMESTAMP",
    )
    appended = []
    monkeypatch.setattr(S, "read_jdbc", lambda spark_, url, table, props: returned if table == "top_products" else ctr_rows)
    monkeypatch.setattr(
        S, "append_jdbc", lambda df, url, table, props, column_types=None: appended.append((table, df.collect(), column_types))
    )
    tables = S.JdbcRankingTables(spark, "jdbc:fake://db", {"user": "made-up"})
    views = tables.read("TopProducts")
    assert dict(views.dtypes) == {"advertiser_id": "string", "product_id": "string", "views": "bigint", "date": "date"}
    new = R.as_rankings(
        spark.createDataFrame([("a1", "007", 6, dt.date(2024, 12, 10)), ("a1", "008", 1, dt.date(2024, 12, 10))], S.TOP_PRODUCTS_SCHEMA),
        None,
    ).unionByName(R.as_rankings(None, tables.read("TopCTR")))
    out = tables.publish(new, new_run_folder(spark, "test-jdbc"), dates=["2024-12-10"])
    assert sorted((r.model, r.product_id) for r in out.collect()) == [("TopProducts", "008")]
    names = {table: (rows, types) for table, rows, types in appended}
    assert [r.product_id for r in names["top_products"][0]] == ["008"]
    assert names["top_ctr_products"][0] == []
    assert "VARCHAR" in names["top_products"][1]
