"""Flag anomalous executions as they stream in.

The model (scaler, forest and score cut) is fitted once on a batch of history
and broadcast; each streamed row is then scored by the vectorised pandas UDF,
a stateless map, so the stream keeps no state beyond the redelivery filter.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from suite_analytics.operators.anomalies import AnomalyModel
from suite_analytics.streaming.executions import execution_stream, unique_executions

FLAG_COLUMNS = ("execution_id", "ingested_at", "Test_CASE_ID", "environment", "duration", "cpu_usage",
                "memory_usage", "response_time", "anomaly_score", "is_anomaly")


def stream_anomaly_flags(
    spark: SparkSession, model: AnomalyModel, source: str, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the scored and flagged executions arriving under ``source`` to Parquet at ``target``."""
    flagged = model.transform(unique_executions(execution_stream(spark, source))).select(*FLAG_COLUMNS)
    writer = flagged.writeStream.outputMode("append").format("parquet").option("path", target).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
