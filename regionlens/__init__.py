"""Regional web and campaign analytics on Spark.

Raw nested web events become one row per date and session, each labelled with a
UK TV region and a marketing channel.  Two daily rollups (``geo_daily`` and
``geo_channel_daily``) are maintained by full backfills and trailing-window
refreshes, and dashboard reports (league tables, household indexes, trends,
city rankings, channel mix, campaign uplift) are DataFrames over them.

Subpackages:

* ``sources``   -- readers and writers: event shards, the lookup, CSV/JSON files, tables.
* ``functions`` -- Column expressions: event parameters, channel rules, metrics, calendars.
* ``operators`` -- DataFrame -> DataFrame steps: sessions, rollups, reports, campaigns, audits.
* ``plans``     -- jobs that write tables (backfill, refresh, resume) and multi-report tabs.
* ``streaming`` -- Structured Streaming maintenance of the session table and rollups.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
