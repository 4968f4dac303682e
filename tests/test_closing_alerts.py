"""Alerts that are written once, when their time bucket closes."""

from pyspark.sql import functions as F

from sparkwright.plans import logs
from sparkwright.streaming.alerts import file_alert_schema, read_closed_alerts, start_closing_alerts
from sparkwright.streaming.rules import default_log_rules

HOUR = 1704067200  # a full hour, in epoch seconds
LINE = "bundle_id string, severity string, date double, log_file string"


def test_a_minute_over_three_batches_gives_one_message(spark, tmp_path):
    landing, output = str(tmp_path / "in"), str(tmp_path / "alerts")

    def run(*times):
        # Made-up log lines. Each run is a restart of the service.
        lines = [("com.x", "Error", float(t), "f") for t in times]
        spark.createDataFrame(lines, LINE).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINE).parquet(landing)
        prepared = stream.withColumn("epoch", F.col("date")).withColumn("date", logs.epoch_minute_label("date"))
        rules = default_log_rules(threshold=4)
        start_closing_alerts(prepared, rules, str(tmp_path / "state"), output, "10 minutes").awaitTermination()
        return sorted((r.rule, r.bucket, r.errors) for r in read_closed_alerts(spark, output, file_alert_schema(prepared, rules, ())).collect())

    minute, hour = ("minute", "2024-01-01 00:00", 5), ("bundle_hour", "2024-01-01 00", 6)
    assert run(HOUR + 1, HOUR + 2) == []
    assert run(HOUR + 3, HOUR + 4) == []
    assert run(HOUR + 5, HOUR + 59, HOUR + 60 * 50) == []
    assert run(HOUR + 3600 * 2) == [hour, minute]
    assert run(HOUR + 3600 * 9) == [hour, minute]
    assert run(HOUR + 7) == [hour, minute]  # too late to count
