"""The whole service at work, and drills that rehearse its recovery from failures."""

import logging
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.clock import make_stepping_clock
from newsloom.functions.expressions import to_aliased_columns, time_literal
from newsloom.operators.enrichments import is_alert
from newsloom.plans import consumer, cycle, producer, refresh
from newsloom.queries.export import UNTHROTTLED_ALLOWANCE, Export
from newsloom.sources.dataset import AS_OF
from newsloom.sources.store import Store, row_counts
from newsloom.sources.topics import FolderTopic
from newsloom.streaming.replay import StreamReplay
from newsloom.streaming.runner import run_stream

log = logging.getLogger(__name__)


class DrillFailure(RuntimeError):
    """A failure raised on purpose."""


def _build_full_refresh_settings(export: Export, now: datetime) -> cycle.CycleSettings:
    store = export.store("bronze", "silver", "enrichments", "runs")
    return cycle.CycleSettings(
        store,
        export.failover(),
        UNTHROTTLED_ALLOWANCE,
        refresh.rebuild,
        make_stepping_clock(now),
    )


def _run_and_measure(export: Export, settings: cycle.CycleSettings) -> DataFrame:
    """Run one cycle; return its counters and the sizes of the tables as it left them."""
    run = cycle.run_cycle(export.raw_topic(), settings)
    store = settings.store
    values = asdict(run) | {"run_at": time_literal(run.run_at)}
    counters = (
        f"CAST({values[column.name]} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schemas.build_schema(schemas.RUN_LOG, dead_letters=schemas.LONG)
    )
    tables = {
        "bronze_rows": store.bronze,
        "articles": store.silver,
        "enriched": store.enrichments,
    }
    return row_counts(tables).selectExpr(*counters, "*")


def scheduler_cycle(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run one whole cycle, and return the logged run with the store's sizes afterwards."""
    export = Export(spark, data_dir)
    return _run_and_measure(export, _build_full_refresh_settings(export, now))


def cycle_failure_recovery(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """A drill: the first of three cycles fails at its refresh, and the next ones catch up."""

    def broken_refresh(store: Store) -> int:
        raise DrillFailure("this refresh was made to fail")

    export = Export(spark, data_dir)
    sound = _build_full_refresh_settings(export, now)
    cycles = [replace(sound, refresh=broken_refresh), sound, sound]
    return reduce(
        DataFrame.union, [_run_and_measure(export, settings) for settings in cycles]
    )


def stream_cycles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run a cycle without a budget on each micro-batch; return every article with its scores."""
    export = Export(spark, data_dir)
    store = export.store("bronze", "enrichments")
    # New batches must be stamped later than all that has landed, or they would win over it.
    landed_s = (
        export.bronze().selectExpr("unix_seconds(max(ingested_at))").first()[0] or 0
    )
    start = max(now, datetime.fromtimestamp(landed_s, UTC) + timedelta(seconds=1))
    settings = cycle.CycleSettings(
        store, export.failover(), allowance=None, clock=make_stepping_clock(start)
    )

    replay = StreamReplay(export.table("raw_topic"), "kafka_offset")
    topic = FolderTopic(spark, replay.inbox)
    while replay.deliver():
        cycle.stream_cycles(topic, settings, every_s=None)
    if not store.runs.exists():
        # An empty topic brings no micro-batch, yet the backlog is still there to work on.
        cycle.run_cycle(topic, settings)

    articles = store.gold.read().select(
        "article_id", "title", "source_domain", "published", "word_count"
    )
    scores = store.enrichments.read().select(
        "article_id", "importance", "category", "model"
    )
    return articles.join(scores, "article_id", "left")


def stream_resume(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """A drill: the consumer crashes between writing a batch and committing it, and is restarted.

    Returns where each offset was stored and in how many ``copies``.
    """
    export = Export(spark, data_dir)
    store = export.store()
    clock = make_stepping_clock(now)
    replay = StreamReplay(export.table("raw_topic"), "kafka_offset")
    topic = FolderTopic(spark, replay.inbox)

    def land_and_crash(records: DataFrame, label: str) -> None:
        consumer.ingest_batch(records, store, clock(), label)
        raise DrillFailure("this consumer was made to stop before its commit")

    replay.deliver()
    consumer.drain_topic(topic, store, clock)
    replay.deliver()
    try:
        run_stream(topic.stream(), land_and_crash, store.position(consumer.CONSUMER))
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise
    replay.deliver_rest()
    consumer.drain_topic(topic, store, clock)
    if consumer.drain_topic(topic, store, clock) != consumer.Landed():
        raise RuntimeError("a start with nothing new landed records")

    landed = store.bronze.read().selectExpr(
        "kafka_offset", "'bronze' AS destination", "article_id"
    )
    stored = landed.union(
        store.dead_letters.read().selectExpr("dead_offset", "'dead'", "NULL")
    )
    return stored.groupBy(*stored.columns).agg(*to_aliased_columns(copies="count(*)"))


def feeds_to_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """The whole service from an empty store: feed documents in, scored alerts out."""
    export = Export(spark, data_dir)
    store, topic = export.store(), export.new_topic()
    producer.publish(export.harvest(), topic, ordered=True)
    settings = cycle.CycleSettings(
        store, export.failover(), allowance=None, clock=make_stepping_clock(now)
    )
    if stage := cycle.run_cycle(topic, settings).failed_stage:
        raise RuntimeError(f"the {stage} stage failed; its error is in the log")

    deliveries = (
        store.bronze.read()
        .groupBy("article_id")
        .agg(*to_aliased_columns(deliveries="count(*)"))
    )
    alerts = (
        store.enrichments.read()
        .filter(is_alert())
        .join(store.gold.read(), "article_id")
    )
    return alerts.join(deliveries, "article_id").selectExpr(
        *(
            "article_id",
            "title",
            "url",
            "source_domain AS source",
            "published",
            "reading_time_min",
        ),
        *("importance", "category", "sentiment", "summary", "model", "deliveries"),
    )


def store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the export into it and refresh it, listing its tables at each phase."""
    export = Export(spark, data_dir)
    root = export.store().root

    def inventory(phase: str) -> DataFrame:
        reader = Store.open(spark, root, read_only=True)
        return reader.inventory().selectExpr(f"'{phase}' AS phase", "*")

    store = Store.open(spark, root)
    phases = [inventory("created")]

    store.bronze.append(export.bronze())
    store.enrichments.append(export.enrichments())
    store.runs.append(export.runs())
    store = Store.open(spark, root)
    phases.append(inventory("loaded"))

    try:
        refresh.rebuild(store)
    except refresh.CheckViolation as violation:
        log.error("the refresh failed its checks: %s", violation)
    return reduce(DataFrame.union, [*phases, inventory("refreshed")])
