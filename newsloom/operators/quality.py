"""Uniqueness and not-null checks on the article tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns

KEY = "article_id"

# Non-nullable columns for each layer. The key must also be unique in every layer.
REQUIRED_COLUMNS = {
    "deliveries": (KEY, "title", "url", "source"),
    "silver": (KEY, "title", "url", "source"),
    "gold": (KEY, "reading_time_min"),
}


def check_table(df: DataFrame, key: str, required_cols: Sequence[str]) -> DataFrame:
    """Run all data quality checks in a single scan and return one row per check.

    ``unique`` violations count the non-null keys that have duplicates; ``not_null`` violations
    count rows.
    """
    key_counts = df.groupBy(key).agg(
        *to_aliased_columns(copies="count(*)"),
        *to_aliased_columns(
            **{f"no_{name}": f"count_if({name} IS NULL)" for name in required_cols}
        ),
    )
    checks = [f"struct('{key}', 'unique', count_if(copies > 1 AND {key} IS NOT NULL))"]
    checks += [
        f"struct('{name}', 'not_null', coalesce(sum(no_{name}), 0))"
        for name in required_cols
    ]
    totals = key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS rows_checked",
        f"array({', '.join(checks)}) AS checks",
    )
    return totals.selectExpr(
        "rows_checked", "inline(checks) AS (column_name, check_name, violations)"
    ).selectExpr(
        "column_name",
        "check_name",
        "rows_checked",
        "violations",
        "violations = 0 AS passed",
    )


def check_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Run the checks for each given layer and combine the results into one report."""
    reports = (
        check_table(df, KEY, REQUIRED_COLUMNS[layer]).selectExpr(
            f"'{layer}' AS layer", "*"
        )
        for layer, df in layers.items()
    )
    return reduce(DataFrame.union, reports)
