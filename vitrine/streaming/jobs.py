"""Streaming jobs over log folders that grow as files arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from vitrine.functions.dates import event_day, is_malformed_date, utc_instant
from vitrine.operators.counts import KEYS, with_ctr
from vitrine.operators.events import AD_TYPES, CLICK, IMPRESSION, keep_listed
from vitrine.operators.rankings import DEFAULT_K, top_k
from vitrine.sources.versions import read_if_any
from vitrine.sources.uploads import LINES_SCHEMA, UploadLog
from vitrine.sources.versions import VersionedTable

LOG_SCHEMA = {
    "ads_views": "advertiser_id STRING, product_id STRING, type STRING, date STRING, received_at TIMESTAMP",
    "product_views": "advertiser_id STRING, product_id STRING, date STRING, received_at TIMESTAMP",
}
# Micro-batches after which running counts are folded into one table.
COMPACT_EVERY = 50
EVENTS_SCHEMA = (
    "log STRING, advertiser_id STRING, product_id STRING, type STRING, date STRING, "
    "received_at TIMESTAMP, event_day DATE"
)


def read_log_stream(spark: SparkSession, folder: str, log: str, files_per_trigger: int | None = None) -> DataFrame:
    """A log folder as a stream of its Parquet files, oldest file first.

    A micro-batch takes all files that have arrived, or ``files_per_trigger`` at most.
    """
    return _file_stream(spark, LOG_SCHEMA[log], files_per_trigger).parquet(folder)


def _file_stream(spark: SparkSession, schema: str, files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def _start(df: DataFrame, checkpoint: str, sink: Callable, mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _batch_writer(path: str) -> Callable:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


# ---------------------------------------------------------------- filter

def tagged_stream(stream: DataFrame, log: str) -> DataFrame:
    type_col = F.col("type") if "type" in stream.columns else F.lit(None).cast("string")
    return stream.select(
        F.lit(log).alias("log"), "advertiser_id", "product_id", type_col.alias("type"), "date", "received_at"
    )


def stream_active_events(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Continuously keep listed advertisers' rows of both log streams.

    Rows with a null or ISO date pass to ``<out>/events``; listed rows with a
    malformed date go to ``<out>/quarantine``. The allow-list is a static
    table joined to each micro-batch.
    """
    rows = keep_listed(tagged_stream(ads, "ads_views").unionByName(tagged_stream(views, "product_views")), advertisers)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _batch_writer(f"{out}/events")(batch.where(~is_malformed_date("date")).withColumn("event_day", event_day("date")), batch_id)
        _batch_writer(f"{out}/quarantine")(batch.where(is_malformed_date("date")), batch_id)
        batch.unpersist()

    return _start(rows, checkpoint, sink, once=once)


def read_active_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{out}/events").drop("batch_id")


# ---------------------------------------------------------------- counts

def _counted(stream: DataFrame, advertisers: DataFrame) -> DataFrame:
    return keep_listed(stream, advertisers).where(F.col("product_id").isNotNull() & event_day("date").isNotNull())


def _running(rows: DataFrame, metrics: dict[str, Column], out: str, checkpoint: str, once: bool, compact_every: int) -> StreamingQuery:
    """Running totals per pair: each micro-batch adds its own counts, so no state has to fit in memory.

    Every ``compact_every`` micro-batches, all counts so far are folded into one table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(f"{out}/changes")(batch.groupBy(*KEYS).agg(*[m.alias(name) for name, m in metrics.items()]), batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_counts(batch.sparkSession, out, tuple(metrics), batch_id)

    return _start(rows, checkpoint, sink, once=once)


def stream_view_counts(
    views: DataFrame, advertisers: DataFrame, out: str, checkpoint: str, once: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Running views per active (advertiser, product) as product views stream in."""
    return _running(_counted(views, advertisers), {"views": F.count("*")}, out, checkpoint, once, compact_every)


def stream_click_impression_counts(
    ads: DataFrame, advertisers: DataFrame, out: str, checkpoint: str, once: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Running clicks and impressions per active pair as ad events stream in."""
    metrics = {"clicks": F.count_if(F.col("type") == CLICK), "impressions": F.count_if(F.col("type") == IMPRESSION)}
    return _running(_counted(ads.where(F.col("type").isin(*AD_TYPES)), advertisers), metrics, out, checkpoint, once, compact_every)


def _counts_schema(metrics: tuple[str, ...]) -> str:
    return ", ".join([f"{k} STRING" for k in KEYS] + [f"{m} BIGINT" for m in metrics])


def _compacted(spark: SparkSession, out: str, metrics: tuple[str, ...]) -> VersionedTable:
    """The counts of many micro-batches in one; each version is labelled with the last of them."""
    return VersionedTable(spark, f"{out}/compacted", _counts_schema(metrics))


def current_counts(
    spark: SparkSession, out: str, metrics: tuple[str, ...], through_batch: int | None = None
) -> DataFrame:
    """The counts table now, or after micro-batch ``through_batch``.

    Adds the micro-batches since the last compaction to its result; the
    folders of earlier ones are skipped by their ``batch_id``.
    """
    schema = _counts_schema(metrics)
    changes = read_if_any(spark, f"{out}/changes", f"{schema}, batch_id INT")
    base = _compacted(spark, out, metrics)
    upto = None if through_batch is None else f"{through_batch:012}"
    last = base.newest(upto)
    if last:
        changes = changes.where(F.col("batch_id") > int(last.label))
    if through_batch is not None:
        changes = changes.where(F.col("batch_id") <= through_batch)
    added = base.read(upto).unionByName(changes.drop("batch_id"))
    return added.groupBy(*KEYS).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def compact_counts(spark: SparkSession, out: str, metrics: tuple[str, ...], last: int | None = None) -> int | None:
    """Fold all micro-batches up to ``last``, or all written so far, into one table; returns the last one's number.

    The streams do so by themselves. Reads go on meanwhile.
    """
    if last is None:
        last = read_if_any(spark, f"{out}/changes", f"{_counts_schema(metrics)}, batch_id INT").agg(F.max("batch_id")).first()[0]
    base = _compacted(spark, out, metrics)
    newest = base.newest()
    if last is None or (newest and int(newest.label) >= last):
        return last
    base.replace(current_counts(spark, out, metrics, through_batch=last), label=f"{last:012}")
    return last


def current_view_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_counts(spark, out, ("views",))


def current_click_impression_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_counts(spark, out, ("clicks", "impressions"))


def current_top_products(spark: SparkSession, out: str, k: int = DEFAULT_K) -> DataFrame:
    """The ranking by views as of the latest completed batch, queryable while running."""
    return top_k(current_view_counts(spark, out), "views", k, position="position").select(
        "advertiser_id", "position", "product_id", "views"
    )


def current_top_ctr(spark: SparkSession, out: str, k: int = DEFAULT_K) -> DataFrame:
    """The ranking by CTR as of the latest completed batch."""
    return top_k(with_ctr(current_click_impression_counts(spark, out)), "ctr", k, position="position").select(
        "advertiser_id", "position", "product_id", "clicks", "impressions", "ctr"
    )


# ---------------------------------------------------------------- uploads

def read_upload_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of uploaded files as they arrive, as Parquet files."""
    return _file_stream(spark, LINES_SCHEMA, files_per_trigger).parquet(folder)


def stream_ingest_uploads(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Load uploads as they arrive into the upload log ``out``, each file once, by the batch load's rules.

    A file whose lines come in several micro-batches is judged again as a
    whole with each of them. A repeated micro-batch adds nothing.
    """
    return _start(lines, checkpoint, lambda batch, _: UploadLog(batch.sparkSession, out).load(batch), once=once)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return UploadLog(spark, out).rows()


# ---------------------------------------------------------------- lateness

LATENESS_OUTPUT = "advertiser_id STRING, event_day DATE, views BIGINT, dropped BIGINT"
OPEN_DAYS = f"{LATENESS_OUTPUT}, arrived BIGINT"


def stream_daily_views_with_lateness(
    views: DataFrame,
    advertisers: DataFrame,
    out: str,
    checkpoint: str,
    allowance_days: int = 3,
    once: bool = True,
) -> StreamingQuery:
    """Views per active advertiser and event day, emitted once the day's
    allowance (``event_day + allowance_days`` at 00:00 UTC) has passed.

    Stream time is the latest arrival (received_at) seen so far. A row counts
    when it arrived within the allowance, else it is reported as dropped.
    Files may come in any order: rows of a day that was already emitted
    follow as a further row of that day, which :func:`read_daily_views` adds.

    Each micro-batch takes over the counts of the days that were still open
    after the one before it, adds its own and emits what is due. So it reads
    no more than a few days' counts, and a repeated one overwrites its own.
    """
    deadline = utc_instant(F.col("event_day"), 24 * allowance_days)
    listed = advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()
    counts = (
        F.col("listed").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("received_at").isNotNull()
        & event_day("date").isNotNull()
    )
    # Rows that don't count share one group without a key: they still move the clock.
    rows = views.join(listed.withColumn("listed", F.lit(True)), "advertiser_id", "left").select(
        F.when(counts, F.col("advertiser_id")).alias("advertiser_id"),
        F.when(counts, event_day("date")).alias("event_day"),
        "received_at",
    )

    def last_due(clock: int | None) -> Column:
        """The last event day whose allowance had passed at ``clock`` (microseconds)."""
        if clock is None:
            return F.lit(None).cast("date")
        return F.lit((dt.datetime(1970, 1, 1) + dt.timedelta(days=-allowance_days, microseconds=clock - 1)).date())

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = read_if_any(spark, f"{out}/open/batch_id={batch_id - 1}", OPEN_DAYS)
        before = held.agg(F.max("arrived")).first()[0]
        waiting = held if before is None else held.where(F.col("event_day") > last_due(before))
        own = batch.groupBy("advertiser_id", "event_day").agg(
            F.count_if(F.col("received_at") <= deadline).alias("views"),
            F.count_if(F.col("received_at") > deadline).alias("dropped"),
            F.unix_micros(F.max("received_at")).alias("arrived"),
        )
        # The clock goes on even if no day is open.
        clock = spark.createDataFrame([(None, None, 0, 0, before)], OPEN_DAYS)
        days = waiting.unionByName(own).unionByName(clock).groupBy("advertiser_id", "event_day").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("views", "dropped")], F.max("arrived").alias("arrived")
        )
        _batch_writer(f"{out}/open")(days, batch_id)
        days = spark.read.schema(OPEN_DAYS).parquet(f"{out}/open/batch_id={batch_id}")
        now = days.agg(F.max("arrived")).first()[0]
        _batch_writer(f"{out}/days")(days.where(F.col("event_day") <= last_due(now)).drop("arrived"), batch_id)

    return _start(rows, checkpoint, sink, once=once)


def _added_up(days: DataFrame) -> DataFrame:
    return days.groupBy("advertiser_id", "event_day").agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("dropped").cast("bigint").alias("dropped")
    )


def read_daily_views(spark: SparkSession, out: str) -> DataFrame:
    """Emitted days, with rows that came after a day was emitted added in."""
    return _added_up(spark.read.schema(LATENESS_OUTPUT).parquet(f"{out}/days"))
