"""Pipeline cycle orchestration: consume, refresh and validate, enrich, and log the run."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.clock import Clock, utc_now
from newsloom.operators.failover import Failover
from newsloom.plans import consumer
from newsloom.plans.enrichment import enrich
from newsloom.plans.refresh import catch_up
from newsloom.settings import CYCLE_INTERVAL_S, EnrichmentLimits
from newsloom.sources.store import Store
from newsloom.sources.tables import create_local_df
from newsloom.sources.topics import Topic
from newsloom.streaming.runner import run_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleSettings:
    """Configuration for a cycle. If ``allowance`` is None, the entire backlog is scored.

    ``refresh`` returns the number of articles added to silver. Dead letters are written to the
    store and also published to ``dead_topic``, if set.
    """

    store: Store
    failover: Failover
    allowance: EnrichmentLimits | None = EnrichmentLimits()
    refresh: Callable[[Store], int] = catch_up
    clock: Clock = utc_now
    dead_topic: Topic | None = None


@dataclass
class RunMetrics:
    """Metrics for one cycle. Counters stay at 0 for stages that did not complete."""

    run_at: datetime
    fetched: int = 0
    published: int = 0
    new_articles: int = 0
    ai_calls: int = 0
    failures: int = 0
    duration_s: float = 0.0
    dead_letters: int = 0
    failed_stage: str | None = None


def run_cycle(topic: Topic, settings: CycleSettings) -> RunMetrics:
    """Drain the topic and run the downstream stages, even if there are no new records.

    A stage failure is logged rather than raised, and later stages are skipped. Completed writes
    are not rolled back, and the next cycle resumes from them.
    """
    store = settings.store
    dead_topic = settings.dead_topic
    return _run_stages(
        lambda now: consumer.drain_topic(topic, store, lambda: now, dead_topic),
        settings,
    )


def stream_cycles(
    topic: Topic, settings: CycleSettings, every_s: float | None = CYCLE_INTERVAL_S
) -> None:
    """Run a cycle per micro-batch, every ``every_s`` seconds or, if None, until the topic is drained.

    Idle intervals also run a cycle, so the backlog continues to be processed.
    """
    store = settings.store
    dead_topic = settings.dead_topic

    def process_batch(records: DataFrame, batch_label: str) -> None:
        metrics = _run_stages(
            lambda now: consumer.ingest_batch(
                records, store, now, batch_label, dead_topic
            ),
            settings,
        )
        if metrics.failed_stage == "consume":
            raise RuntimeError(
                "the batch was not landed, so its position must not be committed"
            )

    def run_idle_cycle() -> None:
        _run_stages(lambda now: consumer.Landed(), settings)

    run_stream(
        topic.stream(),
        process_batch,
        store.position(consumer.CONSUMER),
        every_s,
        on_idle=run_idle_cycle,
    )


def _run_stages(
    consume: Callable[[datetime], consumer.Landed], settings: CycleSettings
) -> RunMetrics:
    store = settings.store
    start_time = time.monotonic()
    metrics = RunMetrics(settings.clock())
    stage = "consume"
    try:
        metrics.fetched, metrics.dead_letters = consume(metrics.run_at)
        metrics.published = metrics.fetched

        stage = "refresh"
        metrics.new_articles = settings.refresh(store)

        stage = "enrich"
        metrics.ai_calls = enrich(
            store, settings.failover, settings.allowance, metrics.run_at
        ).selected
    except Exception:
        metrics.failures, metrics.failed_stage = 1, stage
        log.exception(
            "the %s stage failed; later stages wait for the next cycle", stage
        )

    metrics.duration_s = round(time.monotonic() - start_time, 2)
    store.runs.append(create_local_df(store.spark, [asdict(metrics)], schemas.RUN_LOG))
    log.info(
        "cycle %s",
        " ".join(f"{name}={value}" for name, value in asdict(metrics).items()),
    )
    return metrics
