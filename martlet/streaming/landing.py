"""Order stream ingestion: deduplicate order versions and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.expressions import named_exprs
from martlet.sources.schemas import ORDER_COLUMNS
from martlet.sources.table import Table
from martlet.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    deduplicate_stream,
    start,
)

_QUARANTINE_REASON = "CASE WHEN order_id IS NULL THEN 'missing_id' WHEN order_purchase_ts IS NULL THEN 'missing_time' END"


class OrderLanding:
    """Ingests orders into the ``landed_orders`` and ``landing_quarantine`` tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.landed = Table(spark, f"{folder}/landed_orders")
        self.quarantine = Table(spark, f"{folder}/landing_quarantine")
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, orders: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start the landing and quarantine queries. Valid rows are deduplicated regardless of load time."""
        validated = orders.select("*", *named_exprs(defect=_QUARANTINE_REASON))
        valid_orders = deduplicate_stream(
            validated.filter("defect IS NULL").select(*ORDER_COLUMNS)
        )
        return (
            start(
                valid_orders,
                self._land,
                f"{self._checkpoint}/landed",
                trigger,
                stateful=True,
            ),
            start(
                validated.filter("defect IS NOT NULL"),
                self._set_aside,
                f"{self._checkpoint}/quarantine",
                trigger,
            ),
        )

    def _land(self, batch: MicroBatch) -> None:
        self.landed.append(batch.rows, batch.id)

    def _set_aside(self, batch: MicroBatch) -> None:
        self.quarantine.append(batch.rows, batch.id)
