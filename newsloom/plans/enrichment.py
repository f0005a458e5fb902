"""The enrichment stage: select articles from the backlog, score them and store the results."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import count, groupby
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.clock import Clock, utc_now
from newsloom.functions.expressions import time_literal
from newsloom.operators import backlog, enrichments
from newsloom.operators.failover import (
    ARTICLE_TEXT_COLUMNS,
    OUTCOME_COLUMNS,
    Failover,
    defer,
    stop_at_quota,
)
from newsloom.operators.ordering import (
    SMALL_K_THRESHOLD,
    compute_top_k_with_filter,
    top_k,
)
from newsloom.session import materialize, materialize_with_metrics
from newsloom.settings import EnrichmentLimits
from newsloom.sources.store import Store
from newsloom.sources.tables import Table, create_local_df

log = logging.getLogger(__name__)

REJECTED_WRITES_SCHEMA = schemas.build_schema(
    schemas.ENRICHMENT_WRITES, bad_fields=schemas.STRING
)

OUTCOMES_SCHEMA = schemas.build_schema(
    run_at=schemas.TIMESTAMP,
    batch_pos=schemas.INT,
    article_id=schemas.STRING,
    status=schemas.STRING,
    attempts=schemas.INT,
    model=schemas.STRING,
    result=schemas.MODEL_RESULT,
    error=schemas.STRING,
)

# A backfill prepares its articles for this many passes at a time.
_PREFETCH_PASSES = 4


class EnrichmentCounts(NamedTuple):
    """Counts of articles selected (charged against the budget) and successfully enriched."""

    selected: int = 0
    enriched: int = 0


def turns_table(store: Store) -> Table:
    """Return the table where :func:`drain_backlog` records article outcomes for each cycle."""
    return store.table("turns", OUTCOMES_SCHEMA)


def rejected_writes_table(store: Store) -> Table:
    """Return the table where :func:`upsert_enrichments` quarantines invalid writes."""
    return store.table("rejected_writes", REJECTED_WRITES_SCHEMA, ["write_id"])


def enrich(
    store: Store, failover: Failover, allowance: EnrichmentLimits | None, now: datetime
) -> EnrichmentCounts:
    """Score the next batch within ``allowance``, or the whole backlog if it is ``None``.

    Failed and deferred articles are not written, so they stay in the backlog.
    """
    return enrich_with_outcomes(store, failover, allowance, now)[0]


def enrich_with_outcomes(
    store: Store, failover: Failover, allowance: EnrichmentLimits | None, now: datetime
) -> tuple[EnrichmentCounts, DataFrame]:
    """Like :func:`enrich`, but also return each article's status, attempts, model, result or error."""
    if allowance is None:
        outcomes = failover.score(_read_backlog(store))
    elif size := backlog.budget(store.runs.read(), allowance, now).first().batch_size:
        batch = failover.prepare(_read_queue_head(store, size))
        outcomes = _score_batch(batch, "queue_pos", size, failover, allowance)
    else:
        log.warning("no articles scored: today's model budget is used up")
        return EnrichmentCounts(), create_local_df(
            store.spark, [], OUTCOMES_SCHEMA
        ).select("article_id", *OUTCOME_COLUMNS)

    outcomes, metrics = materialize_with_metrics(
        outcomes.select("article_id", *OUTCOME_COLUMNS),
        selected="count(*)",
        enriched="count_if(status = 'enriched')",
        failed="count(error)",
        reason="min(error)",
    )
    counts = EnrichmentCounts(metrics["selected"], metrics["enriched"])
    if counts.enriched:
        store.enrichments.upsert(
            enrichments.to_enrichments(outcomes, time_literal(now))
        )
    if metrics["failed"]:
        log.warning("%(failed)d articles failed, for example with: %(reason)s", metrics)
    log.info("model stage selected=%d enriched=%d", *counts)
    return counts, outcomes


def drain_backlog(
    store: Store,
    failover: Failover,
    allowance: EnrichmentLimits,
    cycle_times: Sequence[datetime],
) -> DataFrame:
    """Run the enrichment stage as of each of ``cycle_times``, back to back, with no new articles.

    The budget limits how many queued articles these cycles can process, so the large tables are
    read once for those articles and each cycle takes its batch from them. Results and run log rows
    are written per day. Returns every selected article's outcome, as stored in the ``turns`` table.
    """
    cycles_by_day = [
        list(group)
        for _, group in groupby(cycle_times, lambda ts: ts.astimezone(UTC).date())
    ]
    max_articles = sum(
        min(allowance.daily_budget, allowance.cycle_cap * len(day_cycles))
        for day_cycles in cycles_by_day
    )
    queue, queue_metrics = materialize_with_metrics(
        failover.prepare(_read_queue_head(store, max_articles), len(cycle_times)),
        length="count(*)",
    )
    queue_length = queue_metrics["length"]
    outcomes_table = turns_table(store)
    start_version = outcomes_table.version()

    for day_cycles in cycles_by_day:
        remaining_budget = (
            backlog.budget(store.runs.read(), allowance, day_cycles[0])
            .first()
            .remaining
        )
        batches, runs = [], []
        for now in day_cycles:
            size = min(allowance.cycle_cap, remaining_budget, queue_length)
            remaining_budget -= size
            runs.append({"run_at": now, "ai_calls": size, "failures": 0})
            if not size:
                continue
            batch = top_k(queue, ["queue_pos"], size, "batch_pos")
            attempted, batch_metrics = materialize_with_metrics(
                _score_batch(batch, "batch_pos", size, failover, allowance),
                enriched="count_if(status = 'enriched')",
                last="max(queue_pos)",
            )
            batches.append(
                attempted.selectExpr(
                    f"{time_literal(now)} AS run_at", *OUTCOMES_SCHEMA.names[1:]
                )
            )
            pending = _get_pending_articles(attempted, failover).select(*queue.columns)
            if size < queue_length:
                queue_tail = queue.filter(f"queue_pos > {batch_metrics['last']}")
                pending = materialize(pending.union(queue_tail).hint("rebalance"))
            queue = pending
            queue_length = queue_length - batch_metrics["enriched"]
        if batches:
            day_outcomes = outcomes_table.append(
                reduce(DataFrame.union, batches).hint("rebalance")
            )
            store.enrichments.upsert(enrichments.to_enrichments(day_outcomes, "run_at"))
        store.runs.append(create_local_df(store.spark, runs, schemas.RUN_LOG))
    return outcomes_table.read(after=start_version)


def backfill(store: Store, failover: Failover, clock: Clock = utc_now) -> DataFrame:
    """Score the whole backlog in passes, until a pass enriches nothing or the backlog is empty.

    Each pass is written before the next starts, so a restart never resends an enriched article.
    Returns each article's final outcome, with its ``pass_no`` and total ``calls``.
    """
    articles = _read_backlog(store)
    pending = failover.prepare(articles, _PREFETCH_PASSES)
    completed = []
    for pass_no in count(1):
        attempted, metrics = materialize_with_metrics(
            failover.take_turn(pending),
            enriched="count_if(status = 'enriched')",
            left="count_if(status != 'enriched')",
        )
        log.info("backfill pass=%d enriched=%d left=%d", pass_no, *metrics.values())
        if metrics["enriched"]:
            store.enrichments.upsert(
                enrichments.to_enrichments(attempted, time_literal(clock()))
            )

        outcomes = attempted.selectExpr(
            "article_id",
            f"{pass_no} AS pass_no",
            "aggregate(calls, attempts, (total, made) -> total + made) AS calls",
            *OUTCOME_COLUMNS,
        )
        if not metrics["enriched"] or not metrics["left"]:
            return reduce(DataFrame.union, completed, outcomes)
        completed.append(outcomes.filter("status = 'enriched'"))
        pending = _get_pending_articles(attempted, failover)
        if pass_no % _PREFETCH_PASSES == 0:
            retry_articles = articles.join(
                pending.select("article_id", "calls"), "article_id"
            )
            pending = failover.prepare(retry_articles, pass_no + _PREFETCH_PASSES)


def upsert_enrichments(store: Store, writes: DataFrame) -> DataFrame:
    """Upsert the latest valid enrichment write for each article.

    Invalid writes are not applied. They are quarantined in ``rejected_writes`` and returned.
    """
    store.enrichments.upsert(enrichments.get_latest_valid_writes(writes))
    table = rejected_writes_table(store)
    rejected = table.upsert(enrichments.rejected_writes(writes))
    if rejected_count := rejected.count():
        log.warning(
            "%d writes were rejected; they are kept in %s", rejected_count, table.path
        )
    return rejected


def _read_backlog(store: Store) -> DataFrame:
    articles = store.silver.read().drop("fetched_at", "ingested_at", "kafka_offset")
    return backlog.get_unenriched_articles(articles, store.enrichments.history())


def _read_queue_head(store: Store, size: int) -> DataFrame:
    """Select the first ``size`` queued articles using ids and timestamps, then read only their text."""
    pending = _read_backlog(store).select("article_id", "published")
    head, head_filter = compute_top_k_with_filter(
        pending, backlog.NEWEST_FIRST, size, "article_id", "queue_pos"
    )
    texts = (
        store.silver.read()
        .filter(head_filter)
        .selectExpr("article_id", *ARTICLE_TEXT_COLUMNS)
    )
    return texts.join(head.drop("published"), "article_id")


def _get_pending_articles(attempted: DataFrame, failover: Failover) -> DataFrame:
    pending = attempted.filter("status IS DISTINCT FROM 'enriched'")
    return pending.selectExpr(
        f"* EXCEPT (calls, {', '.join(OUTCOME_COLUMNS)})",
        f"{failover.calls_after_turn()} AS calls",
    )


def _mark_deferred(prepared: DataFrame) -> DataFrame:
    null_columns = {
        name: F.lit(None).cast(OUTCOMES_SCHEMA[name].dataType)
        for name in OUTCOME_COLUMNS
    }
    return prepared.withColumns(
        null_columns | {"status": F.lit("deferred"), "attempts": F.lit(0)}
    )


def _score_batch(
    batch: DataFrame,
    position_col: str,
    size: int,
    failover: Failover,
    allowance: EnrichmentLimits,
) -> DataFrame:
    """Score up to ``size`` articles in ``position_col`` order (1-based) until quota is exhausted.

    Calls are sent in chunks, stopping after the chunk that exhausts the quota. Recorded responses
    are free, so when unthrottled they are looked up at once and rows past the cutoff are deferred.
    """
    cutoff_expr = f"min(IF(status = 'quota_exhausted', {position_col}, NULL))"
    if not (failover.live or allowance.pace_s):
        if size <= SMALL_K_THRESHOLD:
            return stop_at_quota(failover.take_turn(batch), [], position_col)
        attempted, metrics = materialize_with_metrics(
            failover.take_turn(batch), stop=cutoff_expr
        )
        return (
            defer(attempted, f"{position_col} > {metrics['stop']}")
            if metrics["stop"]
            else attempted
        )

    batch, batch_metrics = materialize_with_metrics(batch, selected="count(*)")
    chunks, end_pos = [], 0
    while end_pos < batch_metrics["selected"]:
        sleep(allowance.pace_s if end_pos else 0)
        start_pos = end_pos + 1
        end_pos = end_pos + allowance.paced_together
        chunk, metrics = materialize_with_metrics(
            failover.take_turn(
                batch.filter(f"{position_col} BETWEEN {start_pos} AND {end_pos}")
            ),
            stop=cutoff_expr,
        )
        chunks.append(chunk)
        if metrics["stop"]:
            break
    return reduce(
        DataFrame.unionByName,
        chunks,
        _mark_deferred(batch.filter(f"{position_col} > {end_pos}")),
    )
