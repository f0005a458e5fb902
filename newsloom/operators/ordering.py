"""Order-dependent operators that avoid processing an entire table or key in a single task.

A plain window sorts all rows for a key in one task. These operators first range-partition the
rows into *slices* of roughly equal size, so a hot key spans many partitions. Windows run within
each slice, and one summary row per slice and key propagates state between slices.

An ordering is a sequence of SQL expressions, each optionally followed by `` DESC``. Descending
expressions sort nulls last.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import to_aliased_columns, text_literals
from newsloom.session import materialize, materialize_with_metrics

# Largest k for which the top k rows are ranked in one task and their keys inlined in an IN filter.
SMALL_K_THRESHOLD = 1000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Convert an ordering to ``orderBy`` arguments."""
    return [
        (
            F.expr(expr.removesuffix(" DESC")).desc()
            if expr.endswith(" DESC")
            else F.expr(expr)
        )
        for expr in order
    ]


def over(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def top_k(
    df: DataFrame, order: Sequence[str], k: int, rank_col: str = "pos"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. For small ``k``, each task keeps only ``k`` rows."""
    if k > SMALL_K_THRESHOLD:
        ranked = with_global_row_number(df, order, rank_col).filter(
            f"{rank_col} <= {k}"
        )
        return ranked.selectExpr(f"CAST({rank_col} AS INT) AS {rank_col}", *df.columns)
    top_rows = df.orderBy(*sort_columns(order)).limit(k)
    return top_rows.selectExpr(f"row_number() {over([], order)} AS {rank_col}", "*")


def compute_top_k_with_filter(
    df: DataFrame, order: Sequence[str], k: int, key: str, rank_col: str = "pos"
) -> tuple[DataFrame, str]:
    """Materialize :func:`top_k` and return it with a ``key`` predicate for fetching more columns.

    Ranking narrow columns first keeps wide columns out of every shuffle. Unlike a join, the
    predicate is pushed down to the scan. It may match extra rows, so also join with the result.
    """
    top_rows = top_k(df, order, k, rank_col)
    if k > SMALL_K_THRESHOLD:
        return materialize(top_rows), "true"
    materialized, metrics = materialize_with_metrics(
        top_rows, keys=f"collect_list({key})"
    )
    return materialized, f"{key} IN ({text_literals(metrics['keys']) or 'NULL'})"


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "pos",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task shuffles at
    most ``k`` rows of a skewed group.
    """
    ranked = df.selectExpr("*", f"row_number() {over(keys, order)} AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {k}")


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1, using a single range shuffle."""
    sort_cols = sort_columns(order)
    # Range bounds are sampled, so materialize to ensure both reads see the same slices.
    sliced = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    slice_stats = sliced.groupBy("_slice").agg(
        *to_aliased_columns(size="count(*)", last_id="max(_id)")
    )
    offsets = slice_stats.selectExpr(
        "_slice", "sum(size) OVER (ORDER BY _slice) - last_id AS _shift"
    )
    # One offset per slice, so the broadcast is bounded by the number of shuffle partitions.
    with_offsets = sliced.join(F.broadcast(offsets), "_slice")
    return with_offsets.selectExpr(f"_id + _shift AS {output_col}", *df.columns)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys``, ordered by ``order`` and split into materialized slices.

    Keys must be non-null, and keys and order together must uniquely identify a row.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Range-partition ``df``. It is materialized once, so select only the required columns."""
        partitioned = df.repartitionByRange(*sort_columns([*keys, *order]))
        sliced = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice")
        )
        return cls(sliced, keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop("_slice")

    @property
    def _piece(self) -> list[str]:
        return ["_slice", *self.keys]

    def _carry(
        self,
        summary_expr: str,
        state_exprs: dict[str, str],
        output_exprs: dict[str, str],
    ) -> "Sequences":
        """Aggregate by slice and key, derive the cross-slice state, and add the output columns."""
        summaries = self.sliced.groupBy(*self._piece).agg(
            *to_aliased_columns(_summary=summary_expr)
        )
        slice_state = summaries.select(*self._piece, *to_aliased_columns(**state_exprs))
        joined = self.sliced.join(slice_state, self._piece)
        return replace(
            self,
            sliced=joined.select(
                *self.sliced.columns, *to_aliased_columns(**output_exprs)
            ),
        )

    def with_previous(self, value_expr: str, output_col: str) -> "Sequences":
        """Add the previous row's value (lag) within each key, or null for the key's first row."""
        slice_window = over(self._piece, self.order)
        return self._carry(
            f"max_by({value_expr}, struct({', '.join(self.order)}))",
            {"_before": f"lag(_summary) {over(self.keys, ['_slice'])}"},
            {
                output_col: f"IF(row_number() {slice_window} = 1, _before, lag({value_expr}) {slice_window})"
            },
        )

    def with_running_total(self, value_expr: str, output_col: str) -> "Sequences":
        """Add the inclusive running total per key, and the key's total as ``<output_col>_all``."""
        preceding_window = over(self.keys, ["_slice"], _PRECEDING_ROWS_FRAME)
        slice_window = over(self._piece, self.order, "ROWS UNBOUNDED PRECEDING")
        return self._carry(
            f"sum({value_expr})",
            {
                "_before": f"sum(_summary) {preceding_window}",
                "_all": f"sum(_summary) {over(self.keys)}",
            },
            {
                output_col: f"coalesce(_before, 0) + sum({value_expr}) {slice_window}",
                f"{output_col}_all": "_all",
            },
        )

    def runs(self, value_col: str, time_col: str) -> DataFrame:
        """Collapse consecutive rows with the same non-null ``value_col`` (gaps and islands).

        Returns one row per run: the keys, a 1-based ``run_no``, the value, ``run_rows``,
        ``started_at`` from ``time_col``, and ``ended_at`` (the next run's start, null if none).
        """
        slice_window = over(self._piece, self.order)
        key_window = over(self.keys, ["_slice"])
        following_window = over(self.keys, ["_slice DESC"], _PRECEDING_ROWS_FRAME)
        cumulative_window = over(self.keys, ["_slice"], "ROWS UNBOUNDED PRECEDING")

        # Find the run starts for each slice and key in a single sorted pass.
        run_starts = self.sliced.selectExpr(
            "*",
            f"row_number() {slice_window} AS _row",
            f"count(*) {over(self._piece)} AS _rows",
            f"{value_col} <=> lag({value_col}) {slice_window} AS _repeats",
        ).filter("NOT _repeats")
        local_runs = materialize(
            run_starts.selectExpr(
                "*",
                f"row_number() {slice_window} AS _run",
                f"lead(struct(_row, {time_col})) {slice_window} AS _next",
            )
        )

        # Aggregate by slice and key to detect runs that continue from the previous slice.
        summaries = local_runs.groupBy(*self._piece).agg(
            *to_aliased_columns(
                rows="max(_rows)",
                runs="count(*)",
                first=f"min_by({value_col}, _run)",
                last=f"max_by({value_col}, _run)",
                first_start=f"min(struct(_row, {time_col}))",
                second_start="min(IF(_run = 1, _next, NULL))",
            )
        )
        boundaries = summaries.selectExpr(
            "*",
            f"CAST(first <=> lag(last) {key_window} AS INT) AS _continues",
            f"sum(rows) {cumulative_window} - rows AS _rows_before",
        )

        def add_row_offset(start: str) -> str:
            position = f"struct({start}._row + _rows_before AS row, {start}.{time_col} AS time)"
            return f"IF({start} IS NULL, NULL, {position})"

        first_new_start = add_row_offset(
            "IF(_continues = 1, second_start, first_start)"
        )
        slice_state = boundaries.selectExpr(
            *self._piece,
            "_continues",
            "_rows_before",
            f"sum(runs - _continues) {cumulative_window} - runs AS _runs_before",
            f"sum(rows) {over(self.keys)} AS _all_rows",
            f"min({first_new_start}) {following_window} AS _later",
        )
        joined = local_runs.join(slice_state, self._piece).filter("_run > _continues")
        next_start = f"coalesce({add_row_offset('_next')}, _later)"
        return joined.selectExpr(
            *self.keys,
            "_runs_before + _run AS run_no",
            value_col,
            f"coalesce({next_start}.row, _all_rows + 1) - _row - _rows_before AS run_rows",
            f"{time_col} AS started_at",
            f"{next_start}.time AS ended_at",
        )


def count_value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count each value's ``occurrences`` per key, with running totals for :func:`exact_percentile`."""
    histogram = df.groupBy(*keys, value_col).agg(
        *to_aliased_columns(occurrences="count(*)")
    )
    return (
        Sequences.of(histogram, keys, [value_col])
        .with_running_total("occurrences", "place")
        .rows
    )


def exact_percentile(value_col: str, percent: int) -> str:
    """Return a nearest-rank percentile aggregate over :func:`count_value_frequencies` output."""
    return f"min(IF(place * 100 >= {percent} * place_all, {value_col}, NULL))"
