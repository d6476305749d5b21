"""Jobs over the stored ranking tables: what the recommendation service
serves, and checks on what has been published.

``root`` is the folder of the stored tables, such as that of a
:class:`~vitrine.sources.store.RankingStore`; tables never written are empty.
Jobs that also need the allow-list take the store's folder as ``store``, if it
isn't the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import format_day
from vitrine.operators import lookups as L
from vitrine.operators import store_audits as S
from vitrine.operators.backtest import backtest
from vitrine.operators.rankings import TOP_CTR, TOP_PRODUCTS, as_rankings
from vitrine.operators.retention import removable_snapshots
from vitrine.plans.common import SCHEDULE_END, output_folder, tables
from vitrine.sources.csv import read_csv, write_csv
from vitrine.sources.store import RankingStore
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    store = RankingStore(spark, root)
    return store.read(TOP_PRODUCTS), store.read(TOP_CTR)


def recommendations_top_products(spark: SparkSession, root: str, advertiser: str | None = None) -> DataFrame:
    """Each advertiser's views ranking at its own latest stored date, best first."""
    return L.recommendations(_stored(spark, root)[0], TOP_PRODUCTS, advertiser)


def recommendations_top_ctr(spark: SparkSession, root: str, advertiser: str | None = None) -> DataFrame:
    """Each advertiser's CTR ranking at its own latest date in the CTR table."""
    return L.recommendations(_stored(spark, root)[1], TOP_CTR, advertiser)


def recommendation_documents(
    spark: SparkSession, root: str, models: tuple[str, ...] = (TOP_PRODUCTS, TOP_CTR), advertiser: str | None = None
) -> DataFrame:
    """JSON recommendation responses per (model, advertiser); bad model names raise."""
    views, ctrs = _stored(spark, root)
    parts = [L.recommendation_documents(views if m == TOP_PRODUCTS else ctrs, L.check_model(m), advertiser) for m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_top_products(spark: SparkSession, root: str, advertiser: str | None = None, days: int = 7) -> DataFrame:
    """Most viewed product of each stored day in the advertiser's last seven days."""
    return L.history(_stored(spark, root)[0], TOP_PRODUCTS, advertiser, days).orderBy(
        "advertiser_id", F.col("date").desc()
    )


def history_top_ctr(spark: SparkSession, root: str, advertiser: str | None = None, days: int = 7) -> DataFrame:
    """Best-CTR product of each stored day in the advertiser's last seven CTR days."""
    return L.history(_stored(spark, root)[1], TOP_CTR, advertiser, days).orderBy(
        "advertiser_id", F.col("date").desc()
    )


def history_documents(spark: SparkSession, root: str, advertiser: str | None = None, days: int = 7) -> DataFrame:
    """JSON history responses with both seven-day winner lists per advertiser."""
    views, ctrs = _stored(spark, root)
    return L.history_documents(views, ctrs, advertiser, days)


def advertiser_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct advertisers per stored table; the CTR table's count is the headline."""
    return L.advertiser_stats(*_stored(spark, root))


def daily_winners(spark: SparkSession, root: str) -> DataFrame:
    """Top product of every advertiser on every stored date, both tables."""
    return L.all_daily_winners(*_stored(spark, root))


def product_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Position of each ranked product on every stored date."""
    return L.product_rank_history(*_stored(spark, root))


def ranking_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products entering and leaving each ranking between consecutive stored dates."""
    return L.ranking_changes(*_stored(spark, root))


def ranking_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Products in both of an advertiser's latest rankings."""
    return L.ranking_overlap(*_stored(spark, root))


def advertiser_count_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct advertisers and rows per stored run date and table."""
    return L.advertiser_count_by_day(*_stored(spark, root))


def latest_snapshot_dates(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest stored date per table and listing status of every known advertiser."""
    return S.latest_snapshot_dates(*_stored(spark, store or root), tables(spark, root).advertiser_ids)


def stale_advertisers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Advertisers whose latest ranking lags their table's latest run date."""
    return S.stale_advertisers(*_stored(spark, store or root), tables(spark, root).advertiser_ids)


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Run dates missing table-wide and per advertiser."""
    return S.missing_snapshot_days(*_stored(spark, root))


def duplicate_published_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys occurring more than once and whether their copies agree."""
    return S.duplicate_published_rows(*_stored(spark, root))


def oversized_snapshots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Advertiser-days with more than ``k`` stored rows."""
    return S.oversized_snapshots(*_stored(spark, root), k)


def export_rankings_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both stored tables as headed CSV, one folder per table and run date,
    and return the rows read back by header name."""
    folder = output_folder(spark, "export_rankings_csv", out)
    views, ctrs = _stored(spark, root)
    read_back = []
    for name, df, schema in (("top_products", views, TOP_PRODUCTS_SCHEMA), ("top_ctr_products", ctrs, TOP_CTR_SCHEMA)):
        path = f"{folder}/{name}"
        write_csv(df.withColumn("run_date", format_day("date")), path, keep_empty=True, partition_by=("run_date",))
        read_back.append(read_csv(spark, path, schema, keep_empty=True))
    return as_rankings(*read_back)


def dedupe_published_rankings(spark: SparkSession, root: str, store: RankingStore) -> DataFrame:
    """Rewrite the stored tables that hold exact repeated rows without them; return both tables."""
    for model in (TOP_PRODUCTS, TOP_CTR):
        rows = store.read(model)
        if not rows.groupBy(*rows.columns).count().where("count > 1").isEmpty():
            store.replace(model, S.dedupe_rows(rows))
    return store.read_all()


def ranking_snapshot_retention(
    spark: SparkSession, root: str, today: str = SCHEDULE_END, keep_days: int = 14, store: str | None = None
) -> DataFrame:
    """Dated snapshot folders that a clean-up may remove: old ones whose date was never published. Removes nothing."""
    published = RankingStore(spark, store or root).read_all().select("date")
    return removable_snapshots(tables(spark, root).snapshot_files, published, today, keep_days)


def backtest_recommendations(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """How much of the next seven days' views or clicks each published ranking foresaw."""
    t = tables(spark, root)
    return backtest(t.ads_views, t.product_views, *_stored(spark, store or root))
