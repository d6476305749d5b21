"""Questions answered from the stored ranking tables.

The recommendation service answers one advertiser at a time; these operators
answer for all advertisers at once (pass ``advertiser=`` to narrow to one).
"Latest" is per advertiser and per table: a deactivated advertiser still
gets its last ranking, and the two tables keep separate latest dates.
Windows are partitioned by advertiser, whose stored rows are bounded by
the ranking size times the number of run dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import format_day
from vitrine.operators.rankings import MODEL_METRIC, MODELS, TOP_CTR, TOP_PRODUCTS, rank_order

DEFAULT_HISTORY_DAYS = 7


def check_model(model: str) -> str:
    """Model names are case-sensitive: 'TopProducts' or 'TopCTR'."""
    if model not in MODELS:
        raise ValueError(f"invalid model {model!r}; expected one of {', '.join(MODELS)}")
    return model


def _narrow(stored: DataFrame, advertiser: str | None) -> DataFrame:
    return stored if advertiser is None else stored.where(F.col("advertiser_id") == F.lit(advertiser))


def at_latest_date(stored: DataFrame) -> DataFrame:
    """Rows at each advertiser's own latest date in ``stored``."""
    latest = F.max("date").over(Window.partitionBy("advertiser_id"))
    return stored.withColumn("_latest", latest).where(F.col("date") == F.col("_latest")).drop("_latest")


def recommendations(stored: DataFrame, model: str, advertiser: str | None = None) -> DataFrame:
    """Each advertiser's ranking at its latest stored date, best first.

    Every stored row of that date is kept (repeats too, no cut); ``position``
    numbers them from 1 by the metric desc, then product_id asc.
    """
    metric = MODEL_METRIC[check_model(model)]
    rows = at_latest_date(_narrow(stored, advertiser))
    w = Window.partitionBy("advertiser_id").orderBy(*rank_order(metric))
    return rows.select(
        "advertiser_id",
        F.row_number().over(w).alias("position"),
        "product_id",
        metric,
        "date",
    )


def history(
    stored: DataFrame,
    model: str,
    advertiser: str | None = None,
    days: int = DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    """One winner per stored day in the ``days`` days ending at the advertiser's
    latest date; days without rows stay missing. Unordered; the history jobs
    sort it newest date first."""
    metric = MODEL_METRIC[check_model(model)]
    latest = F.max("date").over(Window.partitionBy("advertiser_id"))
    recent = (
        _narrow(stored, advertiser)
        .withColumn("_latest", latest)
        .where(F.col("date") >= F.date_sub(F.col("_latest"), days - 1))
    )
    return daily_winners(recent, metric).select("advertiser_id", "date", "product_id", metric)


def daily_winners(stored: DataFrame, metric: str, by: tuple[str, ...] = ("advertiser_id", "date")) -> DataFrame:
    """The best row of every (advertiser_id, date); ties to the smaller product_id."""
    w = Window.partitionBy(*by).orderBy(*rank_order(metric))
    return stored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def ordered_list(rows: DataFrame, group: list[str], order: list, fields: list) -> DataFrame:
    """Nest rows into one ordered array of records per group.

    ``collect_list`` does not keep order across a shuffle, so each record
    carries its sort key (ascending; negate a key to sort it descending),
    the array is sorted on it, and the key is dropped.
    Lists are bounded by one advertiser's ranking rows.
    """
    keyed = rows.select(*group, F.struct(F.struct(*order).alias("k"), F.struct(*fields).alias("v")).alias("e"))
    return keyed.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list("e")), lambda e: e["v"]).alias("items")
    )


def recommendation_documents(stored: DataFrame, model: str, advertiser: str | None = None) -> DataFrame:
    """Each advertiser's response ``{"recommendations": [...]}`` as JSON text.

    A named advertiser without rows gets an empty list.
    """
    metric = MODEL_METRIC[check_model(model)]
    rows = recommendations(stored, model, advertiser)
    lists = ordered_list(rows, ["advertiser_id"], [F.col("position")], [F.col("product_id"), F.col(metric)])
    if advertiser is not None:
        wanted = stored.sparkSession.range(1).select(F.lit(advertiser).alias("advertiser_id"))
        lists = wanted.join(lists, "advertiser_id", "left")
    empty = F.array().cast(lists.schema["items"].dataType)
    return lists.select(
        F.lit(model).alias("model"),
        "advertiser_id",
        F.to_json(F.struct(F.coalesce("items", empty).alias("recommendations"))).alias("document"),
    )


def history_documents(
    stored_top_products: DataFrame,
    stored_top_ctr: DataFrame,
    advertiser: str | None = None,
    days: int = DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    """``{"history": {"top_products": [...], "top_ctr": [...]}}`` per advertiser.

    Both lists are newest first with dates as ``YYYY-MM-DD``; a list is empty
    when its table has nothing for the advertiser.
    """
    def nested(stored, model, metric, name):
        rows = history(stored, model, advertiser, days)
        return ordered_list(
            rows,
            ["advertiser_id"],
            [-F.unix_date("date")],
            [F.col("product_id"), F.col(metric), format_day("date").alias("date")],
        ).withColumnRenamed("items", name)

    views = nested(stored_top_products, TOP_PRODUCTS, "views", "top_products")
    ctrs = nested(stored_top_ctr, TOP_CTR, "ctr", "top_ctr")
    both = views.join(ctrs, "advertiser_id", "full_outer")
    if advertiser is not None:
        wanted = stored_top_products.sparkSession.range(1).select(F.lit(advertiser).alias("advertiser_id"))
        both = wanted.join(both, "advertiser_id", "left")
    tp_empty = F.array().cast(both.schema["top_products"].dataType)
    ctr_empty = F.array().cast(both.schema["top_ctr"].dataType)
    doc = F.struct(
        F.struct(
            F.coalesce("top_products", tp_empty).alias("top_products"),
            F.coalesce("top_ctr", ctr_empty).alias("top_ctr"),
        ).alias("history")
    )
    return both.select("advertiser_id", F.to_json(doc).alias("document"))


def tagged(stored_top_products: DataFrame, stored_top_ctr: DataFrame, metric_as: str = "metric") -> DataFrame:
    """Both tables on one narrow schema: model, key and the ranked metric."""
    return stored_top_products.select(
        F.lit(TOP_PRODUCTS).alias("model"),
        "advertiser_id",
        "product_id",
        "date",
        F.col("views").cast("double").alias(metric_as),
    ).unionByName(
        stored_top_ctr.select(
            F.lit(TOP_CTR).alias("model"),
            "advertiser_id",
            "product_id",
            "date",
            F.col("ctr").cast("double").alias(metric_as),
        )
    )


def advertiser_stats(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Exact distinct advertisers per table in one pass over both.

    The headline ``advertiser_count`` is the CTR table's count.
    """
    both = tagged(stored_top_products, stored_top_ctr).select("model", "advertiser_id").distinct()
    counts = both.agg(
        F.count_if(F.col("model") == TOP_PRODUCTS).alias("top_products_advertisers"),
        F.count_if(F.col("model") == TOP_CTR).alias("top_ctr_advertisers"),
    )
    return counts.select(
        F.col("top_ctr_advertisers").alias("advertiser_count"),
        "top_products_advertisers",
        "top_ctr_advertisers",
    )


def all_daily_winners(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """The top product of every advertiser and stored date, both tables."""
    return daily_winners(tagged(stored_top_products, stored_top_ctr), "metric", ("model", "advertiser_id", "date")).select(
        "model", "advertiser_id", "date", "product_id", "metric"
    )


def product_rank_history(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Position of each distinct stored (advertiser, product, date), per table.

    A key stored with different values takes its highest metric.
    """
    best = (
        tagged(stored_top_products, stored_top_ctr)
        .groupBy("model", "advertiser_id", "product_id", "date")
        .agg(F.max("metric").alias("metric"))
    )
    w = Window.partitionBy("model", "advertiser_id", "date").orderBy(*rank_order("metric"))
    return best.select("model", "advertiser_id", "product_id", "date", F.row_number().over(w).alias("position"))


def ranking_changes(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Products entering and leaving a ranking between consecutive stored dates.

    Expressed as equi-joins on (model, advertiser, date, product): each
    date's products are anti-joined with the previous stored date's.
    """
    products = tagged(stored_top_products, stored_top_ctr).select("model", "advertiser_id", "date", "product_id").distinct()
    dates = products.select("model", "advertiser_id", "date").distinct()
    steps = dates.withColumn(
        "prev_date", F.lag("date").over(Window.partitionBy("model", "advertiser_id").orderBy("date"))
    ).where(F.col("prev_date").isNotNull())
    keys = ["model", "advertiser_id", "date", "product_id"]
    entered = (
        products.join(steps, ["model", "advertiser_id", "date"])
        .join(
            products.withColumnRenamed("date", "prev_date"),
            ["model", "advertiser_id", "prev_date", "product_id"],
            "left_anti",
        )
        .select(*keys[:3], "prev_date", "product_id", F.lit("entered").alias("change"))
    )
    left = (
        products.withColumnRenamed("date", "prev_date")
        .join(steps, ["model", "advertiser_id", "prev_date"])
        .join(products, keys, "left_anti")
        .select(*keys[:3], "prev_date", "product_id", F.lit("left").alias("change"))
    )
    return entered.unionByName(left)


def ranking_overlap(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Products shared by each advertiser's latest views and latest CTR ranking."""
    latest_views = at_latest_date(stored_top_products).select("advertiser_id", "product_id", F.lit(1).alias("v"), F.lit(0).alias("c"))
    latest_ctr = at_latest_date(stored_top_ctr).select("advertiser_id", "product_id", F.lit(0).alias("v"), F.lit(1).alias("c"))
    per_product = (
        latest_views.unionByName(latest_ctr)
        .groupBy("advertiser_id", "product_id")
        .agg(F.max("v").alias("v"), F.max("c").alias("c"))
    )
    both = (F.col("v") == 1) & (F.col("c") == 1)
    return (
        per_product.groupBy("advertiser_id")
        .agg(
            F.count_if(F.col("v") == 1).alias("views_products"),
            F.count_if(F.col("c") == 1).alias("ctr_products"),
            F.count_if(both).alias("shared"),
            F.array_sort(F.collect_list(F.when(both, F.col("product_id")))).alias("shared_products"),
        )
        .where((F.col("views_products") > 0) & (F.col("ctr_products") > 0))
    )


def advertiser_count_by_day(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Distinct advertisers and rows per (model, date)."""
    return (
        tagged(stored_top_products, stored_top_ctr)
        .groupBy("model", "date")
        .agg(F.count_distinct("advertiser_id").alias("advertisers"), F.count(F.lit(1)).alias("rows"))
    )
