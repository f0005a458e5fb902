"""Score articles with failover across an ordered list of model providers.

Each attempt is one transformation of the whole DataFrame, calling the next provider for the
articles still pending. The failover rules are column expressions shared by all providers.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from newsloom.functions.expressions import text_literal
from newsloom.operators.ordering import over

ARTICLE_TEXT_COLUMNS = ("title", "source", "url", "content_clean")

# Columns added by scoring. ``error`` holds the last attempt's error, if it failed.
OUTCOME_COLUMNS = ("status", "attempts", "model", "result", "error")


class ContextRequirement(NamedTuple):
    """A required ``context`` column with the inputs for the first ``calls`` to model ``label``."""

    label: str
    context: str
    calls: int


class Provider(Protocol):
    """A model that scores articles. ``live`` is true if calls incur costs or have side effects.

    Providers with the same ``source`` are prepared together by the first of them.
    """

    label: str
    live: bool
    source: Hashable

    def prepare(
        self, articles: DataFrame, requirements: Sequence[ContextRequirement]
    ) -> DataFrame:
        """Add a context column for each of ``requirements``."""

    def answer(
        self, articles: DataFrame, context_col: str, call_no: str, output_col: str
    ) -> DataFrame:
        """Make call ``call_no`` where it is not null; add the validated reply as ``output_col``."""


@dataclass(frozen=True)
class Failover:
    """Providers in priority order, and the maximum attempts per *turn* (one scoring pass).

    Attempts use the providers round-robin. A turn ends as ``enriched`` on the first valid reply,
    ``quota_exhausted`` once every provider has reported a quota error, and ``failed`` otherwise.
    """

    providers: Sequence[Provider]
    attempts: int = 3

    def __post_init__(self) -> None:
        if not self.providers:
            raise ValueError("no model provider is configured")
        if self.attempts < 1:
            raise ValueError("an article needs at least one attempt")

    @property
    def live(self) -> bool:
        """Whether any provider makes real calls, which cannot be rolled back."""
        return any(provider.live for provider in self.providers)

    def prepare(self, articles: DataFrame, num_turns: int = 1) -> DataFrame:
        """Replace the article text with the context that providers need for ``num_turns`` turns.

        ``calls`` holds each provider's call count for the article so far; it is added if missing.
        """
        num_providers = len(self.providers)
        if "calls" not in articles.columns:
            articles = articles.selectExpr(
                "*", f"array_repeat(0, {num_providers}) AS calls"
            )
        by_source: dict[Hashable, tuple[Provider, list[ContextRequirement]]] = {}
        for index, provider in enumerate(self.providers[: self.attempts]):
            calls_per_turn = math.ceil((self.attempts - index) / num_providers)
            _, requirements = by_source.setdefault(provider.source, (provider, []))
            requirements.append(
                ContextRequirement(
                    provider.label, f"_context_{index}", num_turns * calls_per_turn
                )
            )
        for provider, requirements in by_source.values():
            articles = provider.prepare(articles, requirements)
        return articles.drop(*ARTICLE_TEXT_COLUMNS)

    def take_turn(self, prepared: DataFrame) -> DataFrame:
        """Run one scoring turn on the prepared articles and add the ``OUTCOME_COLUMNS``."""
        num_providers = len(self.providers)
        reply_cols = [f"_answer_{attempt}" for attempt in range(self.attempts)]
        with_replies = prepared
        for attempt, reply_col in enumerate(reply_cols):
            round_no, index = divmod(attempt, num_providers)
            is_pending = f"{self._ending(reply_cols[:attempt])} IS NULL"
            call_no = f"IF({is_pending}, calls[{index}] + {round_no + 1}, NULL)"
            with_replies = self.providers[index].answer(
                with_replies, f"_context_{index}", call_no, reply_col
            )

        model_cases = (
            f"WHEN {reply_col}.outcome = 'ok' THEN {text_literal(self.providers[i % num_providers].label)}"
            for i, reply_col in enumerate(reply_cols)
        )
        return with_replies.selectExpr(
            f"* EXCEPT ({', '.join(reply_cols)})",
            f"coalesce({self._ending(reply_cols)}, 'failed') AS status",
            f"{' + '.join(f'IF({col} IS NULL, 0, 1)' for col in reply_cols)} AS attempts",
            f"CASE {' '.join(model_cases)} END AS model",
            f"coalesce({', '.join(f'{col}.result' for col in reply_cols)}) AS result",
            f"coalesce({', '.join(reversed(reply_cols))}).error AS error",
        )

    def score(self, articles: DataFrame) -> DataFrame:
        """Prepare the articles and run one scoring turn."""
        return self.take_turn(self.prepare(articles))

    def calls_after_turn(self) -> str:
        """Return SQL that adds a turn's ``attempts`` to the per-provider counts in ``calls``."""
        num_providers = len(self.providers)
        provider_attempts = (
            f"CAST((attempts + {num_providers - 1} - index) DIV {num_providers} AS INT)"
        )
        return f"transform(calls, (made, index) -> made + {provider_attempts})"

    def _ending(self, reply_cols: Sequence[str]) -> str:
        """Return SQL for a turn's terminal status after these replies, null if still pending."""
        num_providers = len(self.providers)

        def any_has_outcome(outcome: str, cols: Sequence[str]) -> str:
            return f"({' OR '.join(f'{col}.outcome <=> {outcome!r}' for col in cols) or 'false'})"

        all_exhausted = " AND ".join(
            any_has_outcome("quota", reply_cols[index::num_providers])
            for index in range(num_providers)
        )
        return (
            f"CASE WHEN {any_has_outcome('ok', reply_cols)} THEN 'enriched' "
            f"WHEN {all_exhausted} THEN 'quota_exhausted' END"
        )


def stop_at_quota(
    outcomes: DataFrame, batch_keys: Sequence[str], position_col: str
) -> DataFrame:
    """Defer all articles after the first ``quota_exhausted`` article in each batch.

    Batch size is bounded by the cycle cap, so the window partitions stay small.
    """
    first_exhausted_pos = (
        f"min(IF(status = 'quota_exhausted', {position_col}, NULL)) {over(batch_keys)}"
    )
    return defer(outcomes, f"{position_col} > {first_exhausted_pos}")


def defer(outcomes: DataFrame, condition: str) -> DataFrame:
    """Mark rows matching ``condition`` as ``deferred`` and reset them as if never attempted."""
    flagged = outcomes.selectExpr("*", f"{condition} AS _deferred")
    return flagged.selectExpr(
        f"* EXCEPT (_deferred, {', '.join(OUTCOME_COLUMNS)})",
        "IF(_deferred, 'deferred', status) AS status",
        "IF(_deferred, 0, attempts) AS attempts",
        *(
            f"IF(_deferred, NULL, {name}) AS {name}"
            for name in ("model", "result", "error")
        ),
    )
