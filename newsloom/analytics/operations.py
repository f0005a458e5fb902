"""Operational metrics: cycle health, budget usage, backlog and alert latency."""

from datetime import datetime

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, time_literal
from newsloom.functions.times import floor_time, seconds_between, utc_date
from newsloom.operators.backlog import get_unenriched_articles
from newsloom.operators.enrichments import is_alert
from newsloom.operators.ordering import (
    Sequences,
    count_value_frequencies,
    exact_percentile,
    top_k,
)
from newsloom.settings import CYCLE_INTERVAL_S, STALE_AFTER_MIN, EnrichmentLimits

# A day's worth of five-minute cycles, and how many of them the listing shows.
RECENT_CYCLES = 288
MAX_LISTED_CYCLES = 20


def count_backlog(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Return one row with the number of articles pending enrichment."""
    return get_unenriched_articles(silver, enrichments).selectExpr(
        "count(*) AS backlog"
    )


def summary(
    runs: DataFrame, silver: DataFrame, enrichments: DataFrame, now: datetime
) -> DataFrame:
    """Summarize the last run, health, recent cycles and failures, and backlog. Empty if no runs."""
    run_stats = top_k(runs, ["run_at DESC", "failures DESC"], RECENT_CYCLES).selectExpr(
        "max(run_at) AS last_run",
        "count(*) AS cycles",
        "coalesce(sum(failures), 0) AS failures",
    )
    age_min = f"{seconds_between('last_run', time_literal(now))} / 60"
    return run_stats.filter("cycles > 0").select(
        "last_run",
        *to_aliased_columns(
            age_min=age_min,
            health=f"IF({age_min} < {STALE_AFTER_MIN}, 'healthy', 'stale')",
        ),
        "cycles",
        "failures",
        count_backlog(silver, enrichments).scalar().alias("backlog"),
    )


def recent_runs(runs: DataFrame, limit: int = RECENT_CYCLES) -> DataFrame:
    """Return the latest cycles, with ``pos`` for list order and ``series_pos`` for chart order."""
    return top_k(
        runs, [f"{name} DESC" for name in schemas.RUNS.names], limit
    ).selectExpr(
        "pos",
        "max(pos) OVER () + 1 - pos AS series_pos",
        f"pos <= {MAX_LISTED_CYCLES} AS listed",
        *schemas.RUNS.names,
    )


def compute_daily_budget_usage(
    runs: DataFrame, limits: EnrichmentLimits = EnrichmentLimits()
) -> DataFrame:
    """Compute daily model budget usage, the exhaustion time, and the number of runs after it."""
    cycles = runs.groupBy(
        "run_at", *to_aliased_columns(run_day=utc_date("run_at"))
    ).agg(
        *to_aliased_columns(
            runs="count(*)",
            used="coalesce(sum(ai_calls), 0)",
            new_articles="coalesce(sum(new_articles), 0)",
        )
    )
    cumulative_window = "OVER (PARTITION BY run_day ORDER BY run_at)"
    cumulative_usage = cycles.selectExpr(
        "*",
        f"sum(used) {cumulative_window} >= {limits.daily_budget} AS exhausted",
        f"sum(runs) {cumulative_window} AS runs_so_far",
    )
    return cumulative_usage.groupBy("run_day").agg(
        *to_aliased_columns(
            runs="sum(runs)",
            used="sum(used)",
            new_articles="sum(new_articles)",
            remaining=f"greatest({limits.daily_budget} - sum(used), 0)",
            exhausted_at="min(run_at) FILTER (WHERE exhausted)",
            starved_runs="coalesce(sum(runs) - min(runs_so_far) FILTER (WHERE exhausted), 0)",
        )
    )


def detect_incidents(runs: DataFrame) -> DataFrame:
    """Find streaks of ``failing`` cycles and gaps between runs that reach the ``stale`` limit."""
    cycles = runs.groupBy("run_at").agg(
        *to_aliased_columns(failed="count_if(failures > 0) > 0")
    )
    timeline = Sequences.of(cycles, [], ["run_at"])
    failure_streaks = timeline.runs("failed", "run_at").filter("failed")
    gaps = timeline.with_previous("run_at", "before").rows.filter(
        f"run_at >= before + INTERVAL {STALE_AFTER_MIN} MINUTES"
    )
    return failure_streaks.selectExpr(
        "'failing' AS kind", "started_at", "ended_at", "run_rows AS cycles"
    ).union(gaps.selectExpr("'stale'", "before", "run_at", "0"))


def backlog_history(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Return hourly ingested and enriched article counts, with the end-of-hour backlog size."""
    article_times = silver.join(
        enrichments.select("article_id", "processed_at"), "article_id", "left"
    )
    events = article_times.selectExpr("""stack(2, ingested_at, true,
                 nvl2(processed_at, greatest(processed_at, ingested_at), NULL), false)
           AS (moment, enters)""").filter("moment IS NOT NULL")
    hourly = events.groupBy(
        *to_aliased_columns(hour_start=floor_time("moment", 3600))
    ).agg(
        *to_aliased_columns(arrived="count_if(enters)", enriched="count_if(NOT enters)")
    )
    # An unpartitioned window is safe here: there is one row per hour regardless of article volume.
    return hourly.selectExpr(
        "*", "sum(arrived - enriched) OVER (ORDER BY hour_start) AS backlog"
    )


def compute_alert_latency(
    silver: DataFrame, enrichments: DataFrame, target_s: int = CYCLE_INTERVAL_S
) -> DataFrame:
    """Compute daily publication-to-alert latency in seconds, with exact percentiles."""
    alerts = silver.join(enrichments.filter(is_alert()), "article_id").select(
        *to_aliased_columns(
            alert_day=utc_date("processed_at"),
            latency=seconds_between("published", "processed_at"),
        )
    )
    latencies = count_value_frequencies(
        alerts.filter("latency IS NOT NULL"), ["alert_day"], "latency"
    )
    return latencies.groupBy("alert_day").agg(
        *to_aliased_columns(
            alerts="sum(occurrences)",
            on_target=f"sum(IF(latency BETWEEN 0 AND {target_s}, occurrences, 0))",
            future_dated="sum(IF(latency < 0, occurrences, 0))",
            p50_s=exact_percentile("latency", 50),
            p95_s=exact_percentile("latency", 95),
            max_s="max(latency)",
        )
    )
