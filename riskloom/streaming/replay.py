"""Replay a stored table through a streaming job for backtesting and restart recovery testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import AnyPath
from riskloom.sources.scratch import create_scratch_folder

Step = Callable[[], object]


class StreamReplay:
    """Range-partitions a table, rows unchanged, into deliveries that are moved to ``source`` one at a time."""

    def __init__(
        self,
        rows: DataFrame,
        order_by: str,
        deliveries: int = 3,
        cuts: Sequence[Column] | None = None,
    ):
        """Each boundary in ``cuts`` starts a new delivery. By default, deliveries are roughly equal in size."""
        folder = create_scratch_folder(rows.sparkSession, "replay")
        self.source = (folder / "source").make_folder()
        self._waiting = folder / "waiting"
        if cuts is None:
            boundaries = rows.agg(
                F.percentile_approx(
                    order_by, [i / deliveries for i in range(1, deliveries)]
                )
            ).scalar()
        else:
            boundaries, deliveries = F.array(*cuts), len(cuts) + 1
        with_delivery = rows.withColumn("delivery", boundaries).withColumn(
            "delivery",
            F.size(F.filter("delivery", lambda boundary: F.col(order_by) >= boundary)),
        )
        with_delivery.write.parquet(str(self._waiting), partitionBy="delivery")
        self._nothing = rows.limit(0)
        self.steps: list[Step] = [
            lambda index=index: self._land(index) for index in range(deliveries)
        ]

    def _land(self, index: int) -> None:
        delivery_path = self._waiting / f"delivery={index}"
        if not delivery_path.exists():
            self._nothing.write.parquet(str(delivery_path))
        delivery_path.move_to(self.source / str(index))

    def run(self, start_query: Callable[[AnyPath], StreamingQuery]) -> None:
        """Replay all deliveries through the query that ``start_query`` creates for the source folder."""
        run_with_restart(lambda: start_query(self.source), self.steps)


def run_with_restart(
    start_query: Callable[[], StreamingQuery],
    steps: Sequence[Step],
    restart_before: int = -1,
) -> None:
    """Run each step and let the query catch up, restarting it before step ``restart_before`` (default: last)."""
    for run_steps in (steps[:restart_before], steps[restart_before:]):
        query = start_query()
        try:
            for step in run_steps:
                step()
                _process_available(query)
        finally:
            query.stop()


def _process_available(query: StreamingQuery) -> None:
    # Wait twice: the first call may return after a source poll that started before the files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
