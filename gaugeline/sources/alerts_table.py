"""The alerts table that dashboards read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline.sources.folders import AppendTable, range_partition_and_sort
from gaugeline.sources.tables import SCHEMAS

ALERT_ORDER = ("anomaly_type", "event_time")


class AlertsTable:
    """An append-only table of alerts, sorted by anomaly type and event time.

    ``extra_schema`` declares columns beyond the standard eight, such as the source of each alert.
    """

    def __init__(self, spark: SparkSession, path: str, extra_schema: str = "") -> None:
        schema = ", ".join(filter(None, [SCHEMAS["anomaly_alerts"], extra_schema]))
        self._table = AppendTable(spark, path, schema)
        self.columns = StructType.fromDDL(schema).fieldNames()

    def add(self, alerts: DataFrame) -> None:
        """Append ``alerts`` to the table."""
        self._table.append(range_partition_and_sort(alerts, *ALERT_ORDER))

    def add_missing(
        self, alerts: DataFrame, key_columns: Sequence[str] = ("alert_id",)
    ) -> DataFrame:
        """Append alerts with no existing match on ``key_columns`` and return the inserted rows."""
        if self._table.writes():
            existing_keys = self.read().select(*key_columns).distinct()
            alerts = alerts.join(existing_keys, list(key_columns), "left_anti")
        self.add(alerts)
        return self._table.read(self._table.writes()[-1:])

    def read(self) -> DataFrame:
        """Return all alerts."""
        return self._table.read()
