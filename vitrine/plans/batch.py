"""The daily ranking job and its variants: one day, a range, a rerun, a restart.

Each day's run validates both logs, keeps listed advertisers' events up to
the run date, ranks products by cumulative views and by CTR, writes dated
snapshots and appends both rankings to the stored tables, first write wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date, event_day, text_between, utc_literal
from vitrine.operators import counts as C
from vitrine.operators import rankings as R
from vitrine.operators.allow_lists import PERIODS_SCHEMA, update_periods
from vitrine.operators.events import (
    EVENT_COLUMNS,
    active_events,
    as_event_log,
    assert_valid_dates_of,
    counted_events,
    keep_listed,
)
from vitrine.operators.log_audits import date_problems
from vitrine.plans.common import REPORT_DATE, SCHEDULE_END, SCHEDULE_START, output_folder, tables, validated_logs
from vitrine.sources.snapshots import (
    read_snapshot,
    read_snapshots,
    snapshot_path,
    write_snapshot,
    write_snapshots_by_date,
)
from vitrine.sources.store import RANKINGS_SCHEMA, RankingStore, RankingTables
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA, Tables
from vitrine.sources.versions import VersionedTable

EVENTS_SCHEMA = (
    "log STRING, advertiser_id STRING, product_id STRING, type STRING, date STRING, "
    "received_at TIMESTAMP, event_day DATE"
)


# ---------------------------------------------------------------- counts

def product_view_counts(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Cumulative views of every active pair up to the run date, before any cut."""
    t = tables(spark, root)
    return C.view_counts(t.product_views, t.advertiser_ids, run_date)


def click_impression_counts(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Cumulative clicks and impressions per active pair, either side may be 0."""
    t = tables(spark, root)
    return C.click_impression_counts(t.ads_views, t.advertiser_ids, run_date)


def product_ctr(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Cumulative CTR of every active pair with clicks and impressions."""
    t = tables(spark, root)
    return C.product_ctr(t.ads_views, t.advertiser_ids, run_date)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views, clicks and impressions per active pair and event day, all days."""
    t = tables(spark, root)
    return C.daily_event_counts(t.ads_views, t.product_views, t.advertiser_ids)


def validate_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date texts that would stop the daily run; empty means it may proceed."""
    t = tables(spark, root)
    return date_problems(t.ads_views, t.product_views)


# ---------------------------------------------------------------- one day

def write_filtered_snapshots(ads, views, advertisers, run_date, out: str) -> DataFrame:
    """Write both filtered logs as the run date's snapshot in one job.

    The snapshot ``filtered_events/run_date=D`` is split by ``log``; it is
    returned re-read, so later steps start from the written rows.
    """
    spark = ads.sparkSession
    both = as_event_log(active_events(ads, advertisers, run_date), "ads_views").unionByName(
        as_event_log(active_events(views, advertisers, run_date), "product_views")
    )
    path = snapshot_path(out, "filtered_events", run_date)
    both.write.mode("overwrite").partitionBy("log").parquet(path)
    return spark.read.schema(EVENTS_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def filter_active_events(spark: SparkSession, root: str, run_date: str = REPORT_DATE, out: str | None = None) -> DataFrame:
    """The daily job's first step: validate, filter and snapshot both logs."""
    t = tables(spark, root)
    ads, views = validated_logs(t)
    folder = output_folder(spark, "filter_active_events", out)
    return write_filtered_snapshots(ads, views, t.advertiser_ids, run_date, folder)


def rank_and_snapshot(ads, views, advertisers, run_date, folder, k, which=("views", "ctr")) -> dict[str, DataFrame]:
    """Write the run date's rankings as its snapshots and return them as read back."""
    spark = (ads if ads is not None else views).sparkSession
    parts = {}
    if "views" in which:
        write_snapshot(R.top_products(views, advertisers, run_date, k), folder, "top_products", run_date)
        parts["views"] = read_snapshot(spark, folder, "top_products", run_date, TOP_PRODUCTS_SCHEMA)
    if "ctr" in which:
        write_snapshot(R.top_ctr(ads, advertisers, run_date, k), folder, "top_ctr_products", run_date)
        parts["ctr"] = read_snapshot(spark, folder, "top_ctr_products", run_date, TOP_CTR_SCHEMA)
    return parts


def top_products(
    spark: SparkSession, root: str, run_date: str = REPORT_DATE, k: int = R.DEFAULT_K, out: str | None = None
) -> DataFrame:
    """Top ``k`` products per active advertiser by cumulative views, snapshotted."""
    t = tables(spark, root)
    _, views = validated_logs(t, ads=False)
    folder = output_folder(spark, "top_products", out)
    return rank_and_snapshot(None, views, t.advertiser_ids, run_date, folder, k, ("views",))["views"]


def top_ctr(
    spark: SparkSession, root: str, run_date: str = REPORT_DATE, k: int = R.DEFAULT_K, out: str | None = None
) -> DataFrame:
    """Top ``k`` products per active advertiser by cumulative CTR, snapshotted."""
    t = tables(spark, root)
    ads, _ = validated_logs(t, views=False)
    folder = output_folder(spark, "top_ctr", out)
    return rank_and_snapshot(ads, None, t.advertiser_ids, run_date, folder, k, ("ctr",))["ctr"]


def run_day(
    spark: SparkSession,
    root: str,
    store: RankingTables,
    run_date: str | dt.date,
    k: int = R.DEFAULT_K,
    out: str | None = None,
    filtered_snapshot: bool = True,
    uploads: str | None = None,
) -> DataFrame:
    """One day end to end; returns both rankings of the day, tagged by model.

    What was loaded into the upload log at ``uploads`` counts too.
    With ``filtered_snapshot`` the filtered logs are written as the day's
    snapshot and the rankings are computed from it, as the scheduled tasks
    hand data to each other, so the semi join and date filter run once.
    That snapshot holds every event up to the run date, so on very large
    logs pass ``filtered_snapshot=False``: the rankings then read the logs
    directly, with the filters pushed into the scan, and nothing but the
    rankings is written.
    """
    t = tables(spark, root, uploads)
    ads, views = validated_logs(t)
    folder = snapshot_folder(spark, store, "daily_rankings", out)
    if filtered_snapshot:
        filtered = write_filtered_snapshots(ads, views, t.advertiser_ids, run_date, folder)
        f_ads = filtered.where(F.col("log") == "ads_views")
        f_views = filtered.where(F.col("log") == "product_views")
        # The snapshot holds listed advertisers only, so they aren't looked up again.
        parts = rank_and_snapshot(f_ads, f_views, None, run_date, folder, k)
    else:
        parts = rank_and_snapshot(ads, views, t.advertiser_ids, run_date, folder, k)
    rankings = R.as_rankings(parts["views"], parts["ctr"])
    store.publish(rankings, staging_folder(spark, folder), dates=[run_date])
    return rankings


def snapshot_folder(spark: SparkSession, store: RankingTables, job: str, out: str | None) -> str:
    """Where a store's jobs keep dated snapshots: ``out``, else beside a
    Parquet store (so a rerun replaces the same date), else a fresh folder."""
    if out:
        return out.rstrip("/")
    root = getattr(store, "root", None)
    return f"{root}/snapshots" if root else output_folder(spark, job, None)


def staging_folder(spark: SparkSession, folder: str) -> str:
    """A new folder for one publish batch, so concurrent or repeated runs never
    share staged rows."""
    import uuid

    return f"{folder}/_staging/{uuid.uuid4().hex}"


def next_run_date(store: RankingTables, first: str | dt.date = SCHEDULE_START) -> dt.date:
    """The date after the last published run of either table; ``first`` for an empty store."""
    last = store.read_all().agg(F.max("date")).first()[0]
    return last + dt.timedelta(days=1) if last else as_date(first)


def daily_rankings(
    spark: SparkSession,
    root: str,
    store: RankingTables,
    run_date: str | None = None,
    out: str | None = None,
    filtered_snapshot: bool = True,
    first: str = SCHEDULE_START,
    uploads: str | None = None,
) -> DataFrame:
    """Run the next (or the given) day end to end and publish it; an empty store starts at ``first``."""
    day = as_date(run_date) if run_date else next_run_date(store, first)
    return run_day(spark, root, store, day, out=out, filtered_snapshot=filtered_snapshot, uploads=uploads)


def publish_rankings(
    spark: SparkSession, root: str, store: RankingTables, run_date: str = REPORT_DATE, out: str | None = None
) -> DataFrame:
    """Append one run date's rankings to the store; return the rows appended."""
    t = tables(spark, root)
    ads, views = validated_logs(t)
    folder = snapshot_folder(spark, store, "publish_rankings", out)
    rankings = R.daily_rankings_of(ads, views, t.advertiser_ids, run_date)
    return store.publish(rankings, staging_folder(spark, folder), dates=[run_date])


def rerun_daily_rankings(
    spark: SparkSession, root: str, store: RankingTables, run_date: str = REPORT_DATE, out: str | None = None
) -> DataFrame:
    """Rerun a published day: replace its snapshots, add only unstored keys.

    Returns every stored row of that date after the rerun.
    """
    run_day(spark, root, store, run_date, out=out)
    return store.read_all().where(F.col("date") == F.lit(as_date(run_date)))


# ---------------------------------------------------------------- ranges

def backfill_rankings(
    spark: SparkSession,
    root: str,
    start: str = SCHEDULE_START,
    end: str = SCHEDULE_END,
    k: int = R.DEFAULT_K,
    out: str | None = None,
) -> DataFrame:
    """Both rankings of every date in ``[start, end]`` in one job, snapshotted per date."""
    t = tables(spark, root)
    ads, views = validated_logs(t)
    folder = output_folder(spark, "backfill_rankings", out)
    rankings = R.backfill_rankings(ads, views, t.advertiser_ids, start, end, k)
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return snapshot_rankings(rankings, folder, days)


def snapshot_rankings(rankings: DataFrame, folder: str, days: list[dt.date]) -> DataFrame:
    """Write the rankings of ``days`` as the snapshots that a daily run writes, and return them as read back."""
    rankings = rankings.persist()
    by_views, by_ctr = R.split_rankings(rankings)
    read_back = []
    for name, rows, schema in (("top_products", by_views, TOP_PRODUCTS_SCHEMA), ("top_ctr_products", by_ctr, TOP_CTR_SCHEMA)):
        write_snapshots_by_date(rows, folder, name, dates=days)
        # The folder may hold the snapshots of other days too.
        read_back.append(read_snapshots(rankings.sparkSession, folder, name, schema).where(F.col("run_date").isin(days)))
    rankings.unpersist()
    return R.as_rankings(*read_back)


def missing_run_dates(store: RankingTables, start, end) -> DataFrame:
    """(model, date) pairs of ``[start, end]`` with no stored row in that model's table."""
    if as_date(start) > as_date(end):
        raise ValueError(f"date range is empty: {start} is after {end}")
    spark = store.spark
    calendar = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(m) for m in R.MODELS])).alias("model"))
        .select("model", F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date"))
    )
    stored_dates = store.read_all().select("model", "date").distinct()
    return calendar.join(stored_dates, ["model", "date"], "left_anti")


def catch_up_missed_runs(
    spark: SparkSession,
    root: str,
    store: RankingTables,
    start: str = SCHEDULE_START,
    end: str = SCHEDULE_END,
    out: str | None = None,
) -> DataFrame:
    """Compute and append the rankings of exactly the dates a table is missing."""
    t = tables(spark, root)
    ads, views = validated_logs(t)
    folder = snapshot_folder(spark, store, "catch_up_missed_runs", out)
    missing = missing_run_dates(store, start, end)
    wanted = [(r["model"], r["date"]) for r in missing.collect()]
    if not wanted:
        return store.read_all().where(F.lit(False))
    only: dict[str, list] = {}
    for model, day in wanted:
        only.setdefault(model, []).append(day)
    days = sorted({d for _, d in wanted})
    rankings = R.backfill_rankings(ads, views, t.advertiser_ids, min(days), max(days), only=only)
    return store.publish(snapshot_rankings(rankings, folder, days), staging_folder(spark, folder), dates=days)


# ---------------------------------------------------------------- late data

def fire_time(run_date: str | dt.date, hour: int = 23) -> dt.datetime:
    """The scheduled run of day D fires at D + 1 day, ``hour``:00 UTC."""
    day = as_date(run_date)
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour))


def arrived_by(log: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Rows that had arrived when the run of ``run_date`` fired."""
    return log.where(F.col("received_at") <= utc_literal(fire_time(run_date)))


def rankings_as_received(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """The day's rankings from only the rows that had arrived when its run fired."""
    t = tables(spark, root)
    ads, views = arrived_by(t.ads_views, run_date), arrived_by(t.product_views, run_date)
    assert_valid_dates_of({"ads_views": ads, "product_views": views})
    return R.daily_rankings_of(ads, views, t.advertiser_ids, run_date)


def restated_rankings(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """How late events changed a day's rankings: as received vs. on all data now.

    One plan per log: each pair's counts are taken with and without the
    arrival cutoff in a single aggregate, exploded into a 'seen' and a 'now'
    row, ranked per (variant, advertiser), and compared per pair with a
    group-by rather than a self-join, so each log is scanned once.
    """
    t = tables(spark, root)
    ads, views = validated_logs(t)
    day = as_date(run_date)
    seen = F.col("received_at") <= utc_literal(fire_time(day))

    def variants(*pairs: tuple[str, F.Column, F.Column | None]) -> F.Column:
        return F.explode(
            F.array(*[F.struct(F.lit(name).alias("variant"), a.alias("x"), b.alias("y")) for name, a, b in pairs])
        )

    view_counts = counted_events(views.select(*C.KEYS, "date", "received_at"), t.advertiser_ids, day).groupBy(*C.KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(seen).alias("n_seen")
    )
    by_views = (
        view_counts.select(*C.KEYS, variants(("now", F.col("n"), F.lit(0)), ("seen", F.col("n_seen"), F.lit(0))).alias("v"))
        .select(*C.KEYS, "v.variant", F.col("v.x").alias("views"))
        .where(F.col("views") >= 1)
    )
    top_views = R.top_k(by_views, "views", by=("variant", "advertiser_id")).select(
        F.lit(R.TOP_PRODUCTS).alias("model"), "variant", *C.KEYS, F.col("views").cast("double").alias("m")
    )
    clicks, shows = F.col("type") == "click", F.col("type") == "impression"
    ad_counts = (
        counted_events(
            ads.select(*C.KEYS, "type", "date", "received_at").where(F.col("type").isin("click", "impression")),
            t.advertiser_ids,
            day,
        )
        .groupBy(*C.KEYS)
        .agg(
            F.count_if(clicks).alias("c"),
            F.count_if(shows).alias("i"),
            F.count_if(seen & clicks).alias("c_seen"),
            F.count_if(seen & shows).alias("i_seen"),
        )
    )
    by_ctr = C.with_ctr(
        ad_counts.select(*C.KEYS, variants(("now", F.col("c"), F.col("i")), ("seen", F.col("c_seen"), F.col("i_seen"))).alias("v"))
        .select(*C.KEYS, "v.variant", F.col("v.x").alias("clicks"), F.col("v.y").alias("impressions"))
    )
    top_ctr = R.top_k(by_ctr, "ctr", by=("variant", "advertiser_id")).select(
        F.lit(R.TOP_CTR).alias("model"), "variant", *C.KEYS, F.col("ctr").alias("m")
    )
    compared = (
        top_views.unionByName(top_ctr)
        .groupBy("model", *C.KEYS)
        .agg(
            F.max(F.when(F.col("variant") == "seen", F.col("m"))).alias("seen_metric"),
            F.max(F.when(F.col("variant") == "now", F.col("m"))).alias("now_metric"),
        )
    )
    status = (
        F.when(F.col("seen_metric").isNull(), "entered")
        .when(F.col("now_metric").isNull(), "left")
        .when(F.col("seen_metric") != F.col("now_metric"), "changed")
    )
    return compared.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "model", *C.KEYS, "status", "seen_metric", "now_metric"
    )


def verify_published_rankings(
    spark: SparkSession, root: str, run_date: str = REPORT_DATE, store: RankingTables | None = None
) -> DataFrame:
    """Every difference between a published day and a fresh computation.

    The published tables are those of ``store``, or else those in ``root``.
    Stored rows are collapsed to distinct rows; a key stored with several
    values is 'changed' if any of them differs.
    """
    t = tables(spark, root)
    ads, views = validated_logs(t)
    day = as_date(run_date)
    expected = R.daily_rankings_of(ads, views, t.advertiser_ids, day)
    stored = (store or RankingStore(spark, root)).read_all().where(F.col("date") == F.lit(day)).distinct()
    metric = F.when(F.col("model") == R.TOP_PRODUCTS, F.col("views").cast("double")).otherwise(F.col("ctr"))
    e = expected.select("model", *C.KEYS, F.col("views").alias("ev"), F.col("clicks").alias("ec"),
                        F.col("impressions").alias("ei"), metric.alias("expected_metric"))
    s = stored.select("model", *C.KEYS, F.col("views").alias("sv"), F.col("clicks").alias("sc"),
                      F.col("impressions").alias("si"), metric.alias("stored_metric"))
    differs = F.when(
        F.col("model") == R.TOP_PRODUCTS, ~F.col("sv").eqNullSafe(F.col("ev"))
    ).otherwise(~F.col("sc").eqNullSafe(F.col("ec")) | ~F.col("si").eqNullSafe(F.col("ei")))
    joined = s.join(e, ["model", *C.KEYS], "full_outer")
    per_key = joined.groupBy("model", *C.KEYS).agg(
        F.max(F.col("sv").isNotNull() | F.col("sc").isNotNull()).alias("has_stored"),
        F.max(F.col("expected_metric").isNotNull()).alias("has_expected"),
        F.max(F.when(F.col("stored_metric").isNotNull() & F.col("expected_metric").isNotNull(), differs)).alias("any_diff"),
        F.max(F.when(differs, F.col("stored_metric"))).alias("diff_metric"),
        F.max("stored_metric").alias("any_stored_metric"),
        F.max("expected_metric").alias("expected_metric"),
    )
    status = (
        F.when(~F.col("has_stored"), "missing")
        .when(~F.col("has_expected"), "extra")
        .when(F.col("any_diff"), "changed")
    )
    return per_key.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "model",
        *C.KEYS,
        "status",
        F.when(F.col("status") == "changed", F.col("diff_metric"))
        .otherwise(F.col("any_stored_metric"))
        .alias("stored_metric"),
        F.when(F.col("status") == "extra", F.lit(None).cast("double"))
        .otherwise(F.col("expected_metric"))
        .alias("expected_metric"),
    )


# ---------------------------------------------------------------- incremental

CUMULATIVE_SCHEMA = "advertiser_id STRING, product_id STRING, views BIGINT, clicks BIGINT, impressions BIGINT"


def merge_day(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Add new counted rows (see ``counts.counted_rows``) into a cumulative state.

    The state is unioned with the raw rows and summed once: existing pairs
    add the new counts, new pairs are inserted, untouched pairs stay, and
    map-side partial aggregation keeps hot pairs cheap.
    """
    as_rows = state.select(
        *C.KEYS, F.col("views").alias("v"), F.col("clicks").alias("c"), F.col("impressions").alias("i")
    )
    return C.summed(as_rows.unionByName(rows.select(*C.KEYS, "v", "c", "i")), *C.KEYS)


def _state_path(folder: str, as_of: dt.date, table: str = "cumulative_counts") -> str:
    return f"{folder}/{table}/as_of={as_of.isoformat()}"


def _latest_state_before(
    spark: SparkSession, folder: str, day: dt.date, table: str = "cumulative_counts"
) -> dt.date | None:
    """Newest stored version before ``day``; None when the table has none yet."""
    try:
        versions = spark.read.parquet(f"{folder}/{table}").select("as_of").distinct()
    except Exception as missing:
        if "PATH_NOT_FOUND" in str(missing) or "UNABLE_TO_INFER_SCHEMA" in str(missing):
            return None
        raise
    row = versions.where(F.col("as_of") < F.lit(day)).agg(F.max("as_of")).first()
    return row[0] if row else None


STATE_SCHEMA = f"{CUMULATIVE_SCHEMA}, as_of DATE, ads_seen BIGINT, views_seen BIGINT"


def upsert_cumulative_counts(
    spark: SparkSession, root: str, day: str = REPORT_DATE, state: str | None = None
) -> DataFrame:
    """Advance the cumulative counts table by one day instead of rescanning history.

    ``state`` holds a version of the table per ``as_of`` date, with the latest
    arrival that it has seen of each log. The newest version up to ``day`` is
    merged with the rows of later days and with those that arrived since for
    days merged before, so each row counts exactly once, however late it is.
    Without such a version, one is first built up to the previous day.

    The table keeps all advertisers and the result those listed now, so an
    advertiser that joins the list comes with its history.
    """
    t = tables(spark, root)
    ads, views = t.ads_views, t.product_views
    stored = VersionedTable(spark, f"{output_folder(spark, 'cumulative_counts', state)}/cumulative_counts", STATE_SCHEMA)
    d = as_date(day)
    arrived = [log.agg(F.unix_micros(F.max("received_at"))).first()[0] for log in (ads, views)]

    def advance(current: DataFrame, rows: DataFrame, as_of: dt.date) -> DataFrame:
        marks = {"as_of": F.lit(as_of), "ads_seen": F.lit(arrived[0]).cast("bigint"), "views_seen": F.lit(arrived[1]).cast("bigint")}
        return stored.replace(merge_day(current, rows).withColumns(marks), label=as_of.isoformat())

    current = stored.read(upto=d.isoformat())
    last = current.select("as_of", "ads_seen", "views_seen").first()
    if last is None:
        before = d - dt.timedelta(days=1)
        current = advance(current, C.counted_rows(ads, views, None, before), before)
        last = (before, *arrived)

    def new(seen: int | None) -> F.Column:
        """Rows not counted yet; a log that was empty so far has no other ones."""
        days = text_between("date", last[0] + dt.timedelta(days=1), d)
        return F.lit(True) if seen is None else days | (F.col("received_at") > F.timestamp_micros(F.lit(seen)))

    merged = advance(current, C.counted_rows(ads.where(new(last[1])), views.where(new(last[2])), None, d), d)
    return keep_listed(merged, t.advertiser_ids).drop("ads_seen", "views_seen")


# ---------------------------------------------------------------- past allow-lists

def allow_list_periods(t: Tables, history: str | None = None) -> DataFrame:
    """The allow-list's history as last updated in the folder ``history``, or else as given in the tables' folder."""
    stored = history and VersionedTable(t.spark, history, PERIODS_SCHEMA)
    return stored.read() if stored and stored.folder() else t.advertiser_ids_history


def update_allow_list_history(
    spark: SparkSession, root: str, today: str = SCHEDULE_END, history: str | None = None
) -> DataFrame:
    """Bring the allow-list's history up to date with today's list; run it daily, so that backfills can look back.

    The updated history replaces that in the folder ``history``, which starts
    as the table ``advertiser_ids_history`` of ``root``.
    """
    t = tables(spark, root)
    folder = output_folder(spark, "allow_list_history", history)
    updated = update_periods(allow_list_periods(t, folder), t.advertiser_ids, today)
    return VersionedTable(spark, folder, PERIODS_SCHEMA).replace(updated)


def backfill_with_past_allow_lists(
    spark: SparkSession,
    root: str,
    start: str = SCHEDULE_START,
    end: str = SCHEDULE_END,
    k: int = R.DEFAULT_K,
    history: str | None = None,
) -> DataFrame:
    """Backfill every run date with the allow-list as it stood on that date.

    ``history`` is the folder that :func:`update_allow_list_history` keeps.
    """
    t = tables(spark, root)
    ads, views = validated_logs(t)
    return R.backfill_with_allow_list_history(ads, views, allow_list_periods(t, history), start, end, k)


# ---------------------------------------------------------------- incremental, as received

def arrived_for(log: DataFrame, day: dt.date, first: bool) -> DataFrame:
    """Rows that the run of ``day`` sees for the first time.

    The first run of a chain sees every row with event day up to ``day``
    that arrived before it fired. Each later run adds the rows that arrived
    since the previous run fired (for earlier days) and the rows of its own
    day that arrived before it fired. Every row then counts exactly once, in
    the first run that saw it. The plain bounds on date text and arrival let
    the scan skip files and row groups of older days.
    """
    fired, before = utc_literal(fire_time(day)), utc_literal(fire_time(day - dt.timedelta(days=1)))
    parsed = event_day("date")
    seen = F.col("received_at") <= fired
    if first:
        return log.where(seen & (parsed <= F.lit(day)))
    late = (parsed <= F.lit(day - dt.timedelta(days=1))) & (F.col("received_at") > before)
    recent = (F.col("received_at") > before) | (F.col("date") >= F.lit(day.isoformat()))
    upto = F.col("date") < F.lit((day + dt.timedelta(days=1)).isoformat())
    return log.where(seen & recent & upto & (late | (parsed == F.lit(day))))


def arrived_since(log: DataFrame, day: dt.date, first: bool) -> DataFrame:
    """Rows that arrived since the run before that of ``day`` fired, whatever their date."""
    arrived = arrived_by(log, day)
    return arrived if first else arrived.where(F.col("received_at") > utc_literal(fire_time(day - dt.timedelta(days=1))))


def rank_cumulative(state: DataFrame, run_date: str | dt.date, k: int = R.DEFAULT_K) -> DataFrame:
    """Both rankings of ``run_date`` from cumulative per-pair counts."""
    day = as_date(run_date)
    by_views = R.top_k(state.where(F.col("views") >= 1), "views", k).withColumn("date", F.lit(day))
    by_ctr = R.top_k(C.with_ctr(state), "ctr", k).withColumn("date", F.lit(day))
    return R.as_rankings(by_views, by_ctr)


def incremental_rankings_as_received(
    spark: SparkSession,
    root: str,
    run_date: str = REPORT_DATE,
    start: str = SCHEDULE_START,
    state: str | None = None,
    k: int = R.DEFAULT_K,
) -> DataFrame:
    """The scheduled run's rankings of ``run_date`` from a stored cumulative state.

    ``state`` keeps one version of the per-pair counts per run date
    (``as_of=D``). The job starts from the newest version before
    ``run_date`` (or from ``start``), adds each following day's newly seen
    rows, writes each new version and ranks the last. Each run reads about
    two days of arrivals plus the previous state, instead of all history,
    and equals :func:`rankings_as_received`.
    """
    t = tables(spark, root)
    ads, views = t.ads_views, t.product_views
    folder = output_folder(spark, "received_counts", state)
    end, first_day = as_date(run_date), as_date(start)
    prev = _latest_state_before(spark, folder, end + dt.timedelta(days=1), "received_counts")
    if prev is not None and prev >= end:
        current = spark.read.schema(CUMULATIVE_SCHEMA).parquet(_state_path(folder, end, "received_counts"))
        return rank_cumulative(current, end, k)
    if prev is None or prev < first_day:
        day, current = first_day, None
    else:
        day = prev + dt.timedelta(days=1)
        current = spark.read.schema(CUMULATIVE_SCHEMA).parquet(_state_path(folder, prev, "received_counts"))
    while day <= end:
        first = current is None
        new_ads, new_views = arrived_for(ads, day, first), arrived_for(views, day, first)
        assert_valid_dates_of({"ads_views": arrived_since(ads, day, first), "product_views": arrived_since(views, day, first)})
        rows = C.counted_rows(new_ads, new_views, t.advertiser_ids)
        merged = C.summed(rows, *C.KEYS) if first else merge_day(current, rows)
        path = _state_path(folder, day, "received_counts")
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.schema(CUMULATIVE_SCHEMA).parquet(path)
        day += dt.timedelta(days=1)
    return rank_cumulative(current, end, k)
