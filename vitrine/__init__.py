"""vitrine: daily product rankings for advertising logs, as Spark jobs.

The library ranks each active advertiser's products by cumulative views and
by click-through rate, publishes the rankings as dated snapshots and
append-only ranking tables, and answers the lookups a recommendation service
serves (latest ranking, seven-day history, advertiser counts), all as
DataFrame plans that Spark partitions and shuffles.

Layout:

* ``functions``  column expressions (date parsing, id normal forms, CTR, JSON)
* ``sources``    table loading, CSV, dated snapshots, JDBC, the ranking store
* ``operators``  DataFrame -> DataFrame building blocks (filters, counts, top-k)
* ``plans``      jobs bound to a table folder: daily run, backfill, lookups,
                 audits, CSV uploads, sketches
* ``streaming``  Structured Streaming versions of the filters and counters
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
