"""Replay a stored table as a stream to backfill or test a streaming job."""

from pyspark.sql import DataFrame

from newsloom.session import new_scratch_path
from newsloom.sources import folders

NUM_REPLAY_BATCHES = 3


class StreamReplay:
    """Range-partitions ``rows`` into roughly equal batches by the numeric ``order_by`` expression.

    The batches are staged in one parallel write, then moved one at a time into ``inbox``, the
    source directory for :meth:`stream`. Rows are replayed unchanged.
    """

    def __init__(
        self, rows: DataFrame, order_by: str, portions: int = NUM_REPLAY_BATCHES
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        scratch_dir = new_scratch_path(self._spark, "replay")
        self.inbox = f"{scratch_dir}/inbox"

        quantiles = ", ".join(str(i / portions) for i in range(1, portions + 1))
        bounds = rows.selectExpr(
            f"approx_percentile({order_by}, array({quantiles}), 100)"
        ).first()[0]
        above_bound_exprs = [
            f"CAST({order_by} > {bound} AS INT)" for bound in (bounds or [])[:-1]
        ]
        batched_df = rows.selectExpr(
            "*", f"{' + '.join(above_bound_exprs) or 0} AS portion"
        )
        batched_df.write.parquet(f"{scratch_dir}/staged", partitionBy="portion")

        staged_paths = folders.glob(
            self._spark, f"{folders.escape_glob(scratch_dir)}/staged/portion=*"
        )
        self._waiting = sorted(
            staged_paths, key=lambda path: int(path.rpartition("=")[2])
        )

    def stream(self) -> DataFrame:
        """Return a stream of all delivered rows, including future deliveries."""
        return folders.stream_parquet(self._spark, self.inbox, self._schema)

    def deliver(self) -> bool:
        """Move the next staged batch into ``inbox``. Return False if none remain."""
        if not self._waiting:
            return False
        batch_path = self._waiting.pop(0)
        folders.move(
            self._spark, batch_path, f"{self.inbox}/{batch_path.rpartition('=')[2]}"
        )
        return True

    def deliver_rest(self) -> None:
        """Move all remaining staged batches into ``inbox``."""
        while self._waiting:
            self.deliver()
