"""Full and incremental refreshes of silver and gold from bronze, with data quality checks."""

from pyspark.sql import DataFrame, Observation, Row

from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators.medallion import (
    find_existing_articles,
    to_gold,
    to_silver,
    to_silver_except,
)
from newsloom.operators.quality import check_layers
from newsloom.session import materialize_with_metrics
from newsloom.sources.store import Store
from newsloom.sources.tables import Table

# Each write to a derived table is labeled with the source table version it was built from.
_SOURCE_VERSION_PREFIX = "reflects-"


class CheckViolation(RuntimeError):
    """A refresh wrote its tables, but they violate the data quality checks in ``failed``."""

    def __init__(self, failed: list[Row]) -> None:
        super().__init__(
            "; ".join(
                f"{c.layer}.{c.column_name} {c.check_name}: {c.violations}"
                for c in failed
            )
        )
        self.failed = failed


def rebuild_silver(store: Store) -> DataFrame:
    """Rebuild silver from all of bronze and return it."""
    label = f"{_SOURCE_VERSION_PREFIX}{store.bronze.version()}"
    return store.silver.replace(to_silver(store.bronze.read()), label)


def rebuild(store: Store) -> int:
    """Rebuild silver, then gold, and validate both in full. Raises :class:`CheckViolation`.

    Returns the net number of articles added to silver.
    """
    previous_count = store.silver.read().count() if store.silver.exists() else 0
    silver = rebuild_silver(store)
    gold = store.gold.replace(
        to_gold(silver), f"{_SOURCE_VERSION_PREFIX}{store.silver.version()}"
    )
    return _validate_tables(silver, gold) - previous_count


def merge_load(
    batch: DataFrame,
    silver: Table,
    label: str = "",
    observation: Observation | None = None,
) -> DataFrame:
    """Merge a batch of bronze rows into silver and return the rows that changed.

    The merge is idempotent and independent of batch order: the result matches a full rebuild.
    The write reports its new ``articles`` to ``observation``, so pass one only with an unused label.
    """
    existing, metrics = materialize_with_metrics(
        find_existing_articles(batch, silver.read()), replaced="count_if(earlier)"
    )
    changed = to_silver_except(batch, existing.filter("NOT earlier"))
    if observation is not None:
        changed = changed.observe(
            observation,
            *to_aliased_columns(articles=f"count(*) - {metrics['replaced']}"),
        )
    # In-order batches replace no rows, and appending avoids the merge-on-read cost of an upsert.
    write = silver.upsert if metrics["replaced"] else silver.append
    return write(changed, label)


def catch_up(store: Store) -> int:
    """Like :func:`rebuild`, but incremental: merge only rows ingested since the last refresh.

    Each table tracks its own source version, so a partially failed refresh can be resumed.
    The checks cover the full tables, so a violation fails every refresh until it is fixed.
    """
    silver_source_version = _get_source_version(store.silver)
    gold_source_version = _get_source_version(store.gold)
    if silver_source_version is None or gold_source_version is None:
        return rebuild(store)
    new_articles = 0
    if (bronze_version := store.bronze.version()) > silver_source_version:
        batch = store.bronze.read(after=silver_source_version)
        observation = Observation()
        merge_load(
            batch,
            store.silver,
            f"{_SOURCE_VERSION_PREFIX}{bronze_version}",
            observation,
        )
        new_articles = observation.get["articles"]
    if writes := [
        write for write in store.silver.writes() if write.number > gold_source_version
    ]:
        changed = store.silver.read(after=gold_source_version)
        modes = {write.mode for write in writes}
        if "replace" in modes:
            write_gold = store.gold.replace
        else:
            write_gold = store.gold.upsert if "upsert" in modes else store.gold.append
        write_gold(to_gold(changed), f"{_SOURCE_VERSION_PREFIX}{writes[-1].number}")
    _validate_tables(store.silver.read(), store.gold.read())
    return new_articles


def _get_source_version(table: Table) -> int | None:
    labels = (
        write.label
        for write in table.writes()
        if write.label.startswith(_SOURCE_VERSION_PREFIX)
    )
    return max(
        (int(label.removeprefix(_SOURCE_VERSION_PREFIX)) for label in labels),
        default=None,
    )


def _validate_tables(silver: DataFrame, gold: DataFrame) -> int:
    """Raise if either table fails a data quality check; otherwise return silver's row count."""
    checks = check_layers({"silver": silver, "gold": gold}).collect()
    if failed := [check for check in checks if not check.passed]:
        raise CheckViolation(failed)
    return next(check.rows_checked for check in checks if check.layer == "silver")
