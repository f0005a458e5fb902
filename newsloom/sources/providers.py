"""Model providers that replay recorded replies or call a live model from the executors."""

import json
import os
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, text_literal
from newsloom.functions.replies import (
    PROMPT_INSTRUCTION,
    REPLY_SCHEMA,
    article_block,
    failed_call_result,
    validate_reply,
    prompt,
)
from newsloom.operators.failover import ContextRequirement
from newsloom.session import materialize, get_shuffle_partitions
from newsloom.settings import RetryPolicy
from newsloom.sources import http

MODELS_SETTING = "spark.newsloom.models"

_CALL_SCHEMA = schemas.build_schema(reply=schemas.STRING, error_text=schemas.STRING)


@dataclass(frozen=True)
class RecordedProvider:
    """A provider that replays the rows of ``replies`` whose model is ``label``."""

    label: str
    replies: DataFrame
    live: ClassVar[bool] = False

    @property
    def source(self) -> DataFrame:
        """The recorded replies, read once for all models that share them."""
        return self.replies

    def prepare(
        self, articles: DataFrame, requirements: Sequence[ContextRequirement]
    ) -> DataFrame:
        """Add the validated results of each model's first ``calls`` calls, using a single join.

        Duplicate records of a call are identical, so the set collected per article and model has
        at most ``calls`` elements.
        """
        filters = {
            context: f"model = {text_literal(label)} AND call_no BETWEEN 1 AND {calls}"
            for label, context, calls in requirements
        }
        agg_expr = "collect_set(struct(call_no, reply, error_text))"
        matching_replies = self.replies.where(" OR ".join(filters.values()))
        calls_by_article = matching_replies.groupBy("article_id").agg(
            *to_aliased_columns(
                **{
                    name: f"{agg_expr} FILTER (WHERE {cond})"
                    for name, cond in filters.items()
                }
            )
        )
        result_expr = validate_reply("call.reply", "call.error_text")
        result_columns = {
            name: F.expr(
                f"map_from_arrays({name}.call_no, transform({name}, call -> {result_expr}))"
            )
            for name in filters
        }
        return articles.join(calls_by_article, "article_id", "left").withColumns(
            result_columns
        )

    def answer(
        self, articles: DataFrame, context: str, call_no: str, output_col: str
    ) -> DataFrame:
        """Look up each call's validated result. An unrecorded call yields an error result."""
        missing_result = failed_call_result(
            "'error'", "'the recording has no such call'"
        )
        result_expr = (
            f"coalesce(try_element_at({context}, {call_no}), {missing_result})"
        )
        return articles.selectExpr(
            "*", f"IF({call_no} IS NULL, NULL, {result_expr}) AS {output_col}"
        )


@dataclass(frozen=True)
class LiveProvider:
    """A provider that calls ``model``, a prompt-to-reply function, on the executors.

    The model receives only the prompt. Any exception it raises is recorded as the call's error text.
    """

    label: str
    model: Callable[[str], str]
    instruction: str = PROMPT_INSTRUCTION
    calls_per_task: int = 4
    live: ClassVar[bool] = True

    @property
    def source(self) -> str:
        """The instruction, which is the only prompt input besides the article."""
        return self.instruction

    def prepare(
        self, articles: DataFrame, requirements: Sequence[ContextRequirement]
    ) -> DataFrame:
        """Add each article's prompt to the required context columns."""
        prompt_expr = prompt(
            article_block("source", "title", "content_clean"), self.instruction
        )
        return articles.selectExpr(
            "*", *(f"{prompt_expr} AS {req.context}" for req in requirements)
        )

    def answer(
        self, articles: DataFrame, context: str, call_no: str, output_col: str
    ) -> DataFrame:
        """Call the model eagerly and checkpoint the replies to avoid repeating paid calls."""
        model = self.model
        calls_per_task = self.calls_per_task

        def call_model(text: str | None) -> dict[str, str] | None:
            try:
                return text and {"reply": model(text)}
            except Exception as error:
                return {"error_text": str(error) or type(error).__name__}

        @F.arrow_udf(_CALL_SCHEMA)
        def call_model_udf(prompts: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(calls_per_task) as pool:
                return pa.array(
                    pool.map(call_model, prompts.to_pylist()),
                    to_arrow_type(_CALL_SCHEMA),
                )

        prompt_col = F.expr(f"IF({call_no} IS NULL, NULL, {context})")
        repartitioned = articles.repartition(
            get_shuffle_partitions(articles.sparkSession), "article_id"
        )
        replies = materialize(
            repartitioned.withColumn(
                "_call", call_model_udf.asNondeterministic()(prompt_col)
            )
        )
        result_expr = validate_reply("_call.reply", "_call.error_text")
        return replies.selectExpr(
            "* EXCEPT (_call)",
            f"IF({call_no} IS NULL, NULL, {result_expr}) AS {output_col}",
        )


@dataclass(frozen=True)
class ChatModel:
    """A client for a hosted model that implements the ``/chat/completions`` HTTP API.

    Replies are constrained to ``REPLY_SCHEMA``. Network and server errors are retried according to
    ``policy``. Other HTTP errors, such as an invalid API key or an exhausted quota, are raised
    immediately for failover to handle.
    """

    base_url: str
    name: str
    api_key: str = field(default="", repr=False)
    temperature: float = 0.2
    policy: RetryPolicy = RetryPolicy(attempts=3, timeout_s=60)
    exchange: http.Exchange = http.exchange

    def __call__(self, text: str) -> str:
        body = {
            "model": self.name,
            "temperature": self.temperature,
            "response_format": {
                "type": "json_schema",
                "json_schema": {
                    "name": "enrichment",
                    "strict": True,
                    "schema": REPLY_SCHEMA,
                },
            },
            "messages": [{"role": "user", "content": text}],
        }
        request = http.Request(
            f"{self.base_url.rstrip('/')}/chat/completions",
            self.policy.timeout_s,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        return json.loads(self._post(request))["choices"][0]["message"]["content"]

    def _post(self, request: http.Request) -> bytes:
        for wait_s in self.policy.waits():
            time.sleep(wait_s)
            try:
                return http.post(self.exchange, request, self.api_key)
            except http.NETWORK_ERRORS as error:
                if isinstance(error, http.HttpStatusError) and error.status < 500:
                    raise
                last_error = error
        raise last_error


def configured_providers(spark: SparkSession) -> list[LiveProvider]:
    """Build providers for the hosted models in the session config, in priority order.

    The setting is a comma-separated list of ``provider/model=base URL``. Each API key is read from
    the ``<PROVIDER>_API_KEY`` environment variable, so it is never exposed in the Spark config.
    """
    providers = []
    for entry in filter(
        None, map(str.strip, spark.conf.get(MODELS_SETTING, "").split(","))
    ):
        label, _, base_url = entry.partition("=")
        provider, _, model = label.partition("/")
        if not (provider and model and base_url):
            raise ValueError(
                f"{MODELS_SETTING} expects provider/model=URL, not {entry!r}"
            )
        api_key = os.environ.get(f"{provider.upper().replace('-', '_')}_API_KEY", "")
        providers.append(LiveProvider(label, ChatModel(base_url, model, api_key)))
    return providers
