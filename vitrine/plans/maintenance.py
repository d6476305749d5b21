"""Jobs that clean the stored tables: mend the logs, and erase advertisers that have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.erasure import departed_advertisers, rows_held, rows_of_others
from vitrine.operators.events import as_event_log
from vitrine.operators.rankings import MODELS
from vitrine.operators.repair import mended, respellings
from vitrine.operators.uploads import with_field
from vitrine.plans.common import SCHEDULE_END, output_folder, tables
from vitrine.session import shared_root
from vitrine.sources.store import TABLE_OF, RankingStore
from vitrine.sources.tables import ADS_VIEWS, PRODUCT_VIEWS, UPLOAD_LINES, read_table, versions


def repair_event_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both logs with one spelling for each id and event type, and resent events once; return their rows.

    ``out`` keeps the mended logs under the names of the originals, so other
    jobs can take it as their folder of logs. The originals stay as they are.
    """
    folder = output_folder(spark, "repair_event_logs", out)
    t = tables(spark, root)
    ads, views = t.ads_views, t.product_views
    respelled = respellings(ads, views).checkpoint()
    ads = versions(spark, folder, ADS_VIEWS).replace(mended(ads, respelled))
    views = versions(spark, folder, PRODUCT_VIEWS).replace(mended(views, respelled))
    return as_event_log(ads, ADS_VIEWS).unionByName(as_event_log(views, PRODUCT_VIEWS))


def erase_departed_advertisers(spark: SparkSession, root: str, store: str, today: str = SCHEDULE_END) -> DataFrame:
    """Remove all rows of advertisers that have left from the tables in ``store``; return how many each table held.

    ``root`` has the allow-list and its history. A table that holds none of
    their rows isn't touched; each other one is replaced whole, and readers see
    its old rows until the new ones are complete. So the job can stop at any
    moment and be run again; it then reports what was still left. The files of
    replaced versions remain until the storage's own clean-up deletes them.
    """
    shared_root(spark)
    t = tables(spark, root)
    gone = departed_advertisers(t.advertiser_ids_history, t.advertiser_ids, today).checkpoint()
    published = RankingStore(spark, store)
    held = {name: read_table(spark, store, name) for name in (ADS_VIEWS, PRODUCT_VIEWS, UPLOAD_LINES)}
    held |= {TABLE_OF[model]: published.read(model) for model in MODELS}
    held[UPLOAD_LINES] = with_field(held[UPLOAD_LINES], "advertiser_id")
    report = rows_held(held, gone).checkpoint()
    for row in report.where("removed > 0").select("table_name").distinct().collect():
        name = row.table_name
        rest = rows_of_others(held[name], gone)
        if name == UPLOAD_LINES:
            rest = rest.drop("advertiser_id")
        versions(spark, store, name).replace(rest, partition_by=("date",) if name in TABLE_OF.values() else ())
    return report
