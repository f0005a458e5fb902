"""Run the news service's jobs. Spark settings come from spark-submit or from --conf."""

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom import queries, schemas
from newsloom.analytics import operations, pages
from newsloom.clock import utc_now
from newsloom.operators.failover import Failover
from newsloom.plans import consumer, cycle, enrichment, producer, refresh
from newsloom.session import build_session
from newsloom.settings import (
    ALERT_THRESHOLD,
    CYCLE_INTERVAL_S,
    EnrichmentLimits,
    RetryPolicy,
)
from newsloom.sources.folders import qualify_path
from newsloom.sources.providers import RecordedProvider, configured_providers
from newsloom.sources.senders import FolderSender, RestProxySender
from newsloom.sources.store import Store
from newsloom.sources.topics import RAW_TOPIC, FolderTopic, KafkaTopic, Topic
from newsloom.sources.transports import HttpTransport, RecordedTransport
from newsloom.streaming import articles, traffic
from newsloom.streaming.scores import AlertNotifier, EnrichmentStats

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

TOPIC_HELP = "a folder, or kafka://SERVERS/TOPIC"
ENDPOINT_KEY_VARIABLE = "NEWSLOOM_ENDPOINT_KEY"

# Each callable takes a store and opens the tables owned by one job.
_TABLE_OWNERS = (
    enrichment.turns_table,
    enrichment.rejected_writes_table,
    articles.FeedChanges,
    articles.ArticleSessionizer,
    articles.ScoringDeadlineMonitor,
    traffic.SourceVolume,
    traffic.DeadLetterRate,
    AlertNotifier,
    EnrichmentStats,
)


class CycleFailed(RuntimeError):
    """Raised when a one-off cycle reports a failed stage."""


def produce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Poll all listed feeds, publish their entries and return the failed polls."""
    retry_policy = RetryPolicy(args.attempts, args.timeout)
    transport = HttpTransport()
    if args.responses:
        responses = spark.read.schema(schemas.FEED_RESPONSES).parquet(args.responses)
        transport = RecordedTransport(responses)
    feed_lists = spark.read.schema(schemas.FEED_LISTS).parquet(args.feed_lists)
    poll_result = producer.harvest(feed_lists, transport, retry_policy, args.salvage)

    if args.topic:
        topic = _open_topic(spark, args.topic)
        return producer.publish(
            poll_result, topic, ordered=bool(args.responses)
        ).failures
    if args.endpoint.startswith(("http://", "https://")):
        sender = RestProxySender(
            args.endpoint, api_key=os.getenv(ENDPOINT_KEY_VARIABLE, "")
        )
    else:
        sender = FolderSender(qualify_path(spark, args.endpoint))
    return producer.post(poll_result, sender, retry_policy, args.per_feed).failures


def consume(spark: SparkSession, args: Arguments) -> None:
    """Drain the topic into the bronze and dead-letter tables."""
    store = Store.open(spark, args.store)
    dead_letter_topic = _open_dead_letter_topic(spark, args)
    consumer.drain_topic(
        _open_source_topic(spark, args), store, dead_topic=dead_letter_topic
    )


def refresh_tables(spark: SparkSession, args: Arguments) -> None:
    """Refresh the silver and gold tables and run data quality checks."""
    args.refresh(Store.open(spark, args.store))


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the entire backlog with no budget limit and return counts by pass and status."""
    outcomes = enrichment.backfill(
        Store.open(spark, args.store), _build_failover(spark, args)
    )
    return outcomes.groupBy("pass_no", "status").count().orderBy("pass_no", "status")


def run_cycles(spark: SparkSession, args: Arguments) -> None:
    """Run the consume, refresh, enrich and log cycle, either once or at a fixed interval."""
    settings = _build_cycle_settings(spark, args)
    topic = _open_source_topic(spark, args)
    run = cycle.run_cycle(topic, settings)
    while not args.once:
        time.sleep(max(0, args.every - run.duration_s))
        run = cycle.run_cycle(topic, settings)
    if run.failed_stage:
        raise CycleFailed(f"the {run.failed_stage} stage failed")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a cycle on every micro-batch of the topic."""
    topic = _open_source_topic(spark, args)
    interval_s = None if args.once else args.every
    cycle.stream_cycles(topic, _build_cycle_settings(spark, args), interval_s)


def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Revalidate the store's dead-letter records and ingest those that now pass."""
    store = Store.open(spark, args.store)
    outcomes = consumer.replay_dead_letters(store.dead_letters.read(), store, utc_now())
    return outcomes.groupBy("outcome").count()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each table and print the superseded folders that can be expired."""
    store = Store.open(spark, args.store)
    for open_tables in _TABLE_OWNERS:
        open_tables(store)
    for table in store.opened.values():
        table.compact()
        for folder in table.superseded():
            print(folder)


def page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the store for the named page's data."""
    store = Store.open(spark, args.store, read_only=True)
    read_silver = store.silver.read
    read_gold = store.gold.read
    read_scores = store.enrichments.read
    match args.name:
        case "alerts":
            return pages.alerts(read_silver(), read_scores(), args.threshold).orderBy(
                "pos"
            )
        case "latest":
            return pages.latest(read_gold())
        case "search":
            return pages.search_articles(
                read_silver(), read_scores(), args.term
            ).orderBy("pos")
        case "statistics":
            return pages.statistics(read_gold(), read_scores(), args.threshold).orderBy(
                "chart", "label"
            )
        case "ops":
            return operations.summary(
                store.runs.read(), read_silver(), read_scores(), utc_now()
            )
    return operations.recent_runs(store.runs.read())


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against exported tables."""
    return queries.by_name()[args.name](spark, args.data_dir)


def _open_topic(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> Topic:
    if not address.startswith("kafka://"):
        return FolderTopic(
            spark, address, RAW_TOPIC, batch_limit or FolderTopic.files_per_batch
        )
    servers, _, topic_name = address.removeprefix("kafka://").partition("/")
    limit = batch_limit or KafkaTopic.records_per_batch
    return KafkaTopic(spark, servers, topic_name or RAW_TOPIC, limit)


def _open_source_topic(spark: SparkSession, args: Arguments) -> Topic:
    return _open_topic(spark, args.topic, args.batch_limit)


def _open_dead_letter_topic(spark: SparkSession, args: Arguments) -> Topic | None:
    return _open_topic(spark, args.dead_topic) if args.dead_topic else None


def _build_failover(spark: SparkSession, args: Arguments) -> Failover:
    if not args.replies:
        return Failover(configured_providers(spark))
    path, *labels = args.replies
    replies = spark.read.schema(schemas.MODEL_REPLIES).parquet(path)
    return Failover([RecordedProvider(label, replies) for label in labels])


def _build_cycle_settings(spark: SparkSession, args: Arguments) -> cycle.CycleSettings:
    failover = _build_failover(spark, args)
    limits = EnrichmentLimits(args.cap, args.budget, args.pace, args.together)
    store = Store.open(spark, args.store)
    dead_letter_topic = _open_dead_letter_topic(spark, args)
    return cycle.CycleSettings(
        store, failover, limits, args.refresh, dead_topic=dead_letter_topic
    )


def _add_store_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the root folder of the service's tables"
    )


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--topic", required=True, help=TOPIC_HELP)
    add(
        "--batch-limit",
        type=int,
        help="the most files, or Kafka records, in one micro-batch",
    )
    add("--dead-topic", help=f"also publish dead letters here: {TOPIC_HELP}")


def _add_refresh_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rebuild",
        dest="refresh",
        action="store_const",
        const=refresh.rebuild,
        default=refresh.catch_up,
        help="rebuild from all of bronze instead of merging what is new",
    )


def _add_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--replies",
        nargs="+",
        metavar=("TABLE", "MODEL"),
        help="replay these models' recorded replies instead of calling the configured ones",
    )


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--once", action="store_true", help="stop when the topic is drained")
    add(
        "--every",
        type=float,
        default=CYCLE_INTERVAL_S,
        help="seconds from cycle to cycle",
    )
    add(
        "--cap",
        type=int,
        default=EnrichmentLimits.cycle_cap,
        help="articles scored per cycle",
    )
    add(
        "--budget",
        type=int,
        default=EnrichmentLimits.daily_budget,
        help="articles scored per day",
    )
    add(
        "--pace",
        type=float,
        default=EnrichmentLimits.pace_s,
        help="seconds between sendings",
    )
    add(
        "--together",
        type=int,
        default=EnrichmentLimits.paced_together,
        help="articles per sending",
    )


def _add_producer_args(parser: argparse.ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--topic", help=TOPIC_HELP)
    target_group.add_argument("--endpoint", help="the URL of a REST proxy, or a folder")
    add = parser.add_argument
    add("--feed-lists", required=True, help="the table of the producers' feed URLs")
    add(
        "--responses",
        help="replay this table of recorded answers instead of downloading",
    )
    add(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="tries per download or post",
    )
    add(
        "--timeout",
        type=float,
        default=RetryPolicy.timeout_s,
        help="seconds per download",
    )
    add(
        "--salvage",
        action="store_true",
        help="keep what can be read of damaged documents",
    )
    add(
        "--per-feed",
        action="store_true",
        help="post one request per feed, not per producer",
    )


def _add_page_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("name", choices=["alerts", "latest", "search", "statistics", "ops", "runs"])
    add("--term", help="what to search for")
    add(
        "--threshold",
        type=int,
        default=ALERT_THRESHOLD,
        help="the least importance of an alert",
    )


def _add_query_args(parser: argparse.ArgumentParser) -> None:
    names = sorted(queries.by_name())
    parser.add_argument("name", choices=names, metavar="NAME", help="%(choices)s")
    parser.add_argument("data_dir", help="the folder of the exported tables")


_CYCLE_OPTIONS = (
    _add_store_args,
    _add_topic_args,
    _add_refresh_args,
    _add_model_args,
    _add_schedule_args,
)

_COMMANDS: dict[
    str, tuple[Command, Sequence[Callable[[argparse.ArgumentParser], None]]]
] = {
    "produce": (produce, [_add_producer_args]),
    "consume": (consume, [_add_store_args, _add_topic_args]),
    "refresh": (refresh_tables, [_add_store_args, _add_refresh_args]),
    "cycle": (run_cycles, _CYCLE_OPTIONS),
    "stream": (stream, _CYCLE_OPTIONS),
    "backfill": (backfill, [_add_store_args, _add_model_args]),
    "replay": (replay, [_add_store_args]),
    "compact": (compact, [_add_store_args]),
    "page": (page, [_add_page_args, _add_store_args]),
    "query": (query, [_add_query_args]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_sets) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_sets:
            add_options(subparser)
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if a data quality check or a one-off cycle fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    spark = spark or build_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        result = args.command(spark, args)
    except (refresh.CheckViolation, CycleFailed) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(pages.ARTICLES_PAGE_SIZE, truncate=60)
    return 0
