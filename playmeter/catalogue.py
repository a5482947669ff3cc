"""Registry of all jobs, queries and tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playmeter.outcome import Outcome
from playmeter.plans import maintenance
from playmeter.plans.ingestion import archive, collectors, cycle, deliveries, repair
from playmeter.plans.ingestion import queries as ingestion_queries
from playmeter.plans.market import estimates, forecast, rhythms
from playmeter.plans.market import queries as market_queries
from playmeter.plans.panel import admission, categories, watchlist
from playmeter.plans.panel import queries as panel_queries
from playmeter.plans.quality import cleanup, gates
from playmeter.plans.quality import queries as quality_queries
from playmeter.plans.supervision import alerts, heartbeat, notices
from playmeter.plans.supervision import queries as supervision_queries
from playmeter.plans.warehouse import (
    backfill,
    catch_up,
    dimensions,
    facts,
    history,
    nightly,
    rebuild,
)
from playmeter.plans.warehouse import queries as warehouse_queries
from playmeter.sources import tables
from playmeter.sources.tables import TableSpec
from playmeter.streaming import archive as live_archive
from playmeter.streaming import consumer, dedup, incidents, live_tables, supervision
from playmeter.streaming import jobs as streams
from playmeter.streaming import queries as streaming_queries

# Jobs take a lake and either modify it or validate it, failing on bad data.
JOBS: dict[str, Callable[..., Outcome]] = {
    "admit-candidates": admission.admit_candidates,
    "check-watchlist": watchlist.check_watchlist,
    "load-watchlist": watchlist.load_watchlist,
    "resolve-categories": categories.resolve_categories,
    "archive-polls": archive.archive_polls,
    "apply-retention": archive.apply_retention,
    "collect-players": collectors.collect_players,
    "collect-viewers": collectors.collect_viewers,
    "collect-prices": collectors.collect_prices,
    "consume": streams.consume_topics,
    "ingest": cycle.run_ingestion,
    "check-ingestion": cycle.check_ingestion,
    "sort-messages": deliveries.sort_out_messages,
    "repair-silver": repair.repair_silver,
    "check-silver": gates.check_silver,
    "promote-day": nightly.promote_day,
    "promote-history": history.promote_history,
    "promote-players": history.promote_players,
    "merge-games": dimensions.load_games,
    "merge-popularity": facts.load_popularity,
    "merge-prices": facts.load_prices,
    "catch-up": catch_up.catch_up,
    "backfill-days": backfill.backfill_warehouse,
    "promote-on-time": backfill.promote_on_time,
    "correct-late-days": backfill.correct_warehouse,
    "rebuild-layers": rebuild.rebuild_layers,
    "check-integrity": gates.check_integrity,
    "check-contracts": gates.check_contracts,
    "clean-warehouse": cleanup.clean_warehouse,
    "supervise": alerts.supervise,
    "escalate": alerts.escalate,
    "notify": notices.notify,
    "heartbeat": heartbeat.send_bulletin,
    "sketch-titles": estimates.sketch_titles,
    "forecast-players": forecast.forecast_players,
    "forecast-day": forecast.forecast_day,
    "cluster-rhythms": rhythms.cluster_rhythms,
    "forward-history": streams.forward_history,
    "follow-calls": streams.follow_calls,
    "follow-distinct-readings": streams.follow_distinct_readings,
    "follow-hourly-events": streams.follow_hourly_events,
    "follow-latest-readings": streams.follow_latest_readings,
    "follow-daily-popularity": streams.follow_daily_popularity,
    "follow-feed-pairs": streams.follow_feed_pairs,
    "follow-failures": streams.follow_failures,
    "supervise-live": streams.supervise_live,
    "import-table": maintenance.import_table,
    "compact-table": maintenance.compact_table,
    "compact-journal": maintenance.compact_journal,
    "list-unused": maintenance.list_unused,
}

_QUERY_MODULES = (
    panel_queries,
    ingestion_queries,
    warehouse_queries,
    quality_queries,
    supervision_queries,
    market_queries,
    streaming_queries,
)

# Queries take (spark, data_dir) and never modify the data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_TABLE_MODULES = (
    tables,
    *map(inspect.getmodule, JOBS.values()),
    *(live_archive, consumer, dedup, incidents, live_tables, supervision),
)

# Shared tables, plus those declared in job modules.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for module in _TABLE_MODULES
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}
