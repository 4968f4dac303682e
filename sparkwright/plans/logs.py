"""SDK log monitoring: prepare log lines and raise windowed error alerts.

Log files carry 24 positional CSV columns. Preparation names them, turns the
epoch ``date`` into its UTC minute label and drops lines whose severity is
exactly ``Success`` (any other spelling, and NULL, is kept, as a
missing-value-preserving ``!=`` would).

Two alert rules are standard: more than ten counted lines in one minute, and
more than ten in one hour for one ``bundle_id``. Alerts are per file (a
file's counters start fresh, so a minute split over two files is counted in
each) or global (all files together).
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.time import epoch_minute_label
from sparkwright.sources.tables import read_table
from sparkwright.streaming.line_rules import LineRule, Streak, run_line_rules
from sparkwright.streaming.rules import AlertRule, default_log_rules, evaluate_rules

# The 24 columns of a log line, in file order.
LOG_COLUMNS = [
    "error_code", "error_message", "severity", "log_location", "mode", "model", "graphics",
    "session_id", "sdkv", "test_mode", "flow_id", "flow_type", "sdk_date", "publisher_id",
    "game_id", "bundle_id", "appv", "language", "os", "adv_id", "gdpr", "ccpa",
    "country_code", "date",
]
LOG_TYPES = {"publisher_id": "BIGINT", "game_id": "BIGINT", "date": "DOUBLE"}
LOG_DDL = ", ".join(f"{c} {LOG_TYPES.get(c, 'STRING')}" for c in LOG_COLUMNS)


def name_columns(raw: DataFrame, extra: Sequence[str] = ("log_file",)) -> DataFrame:
    """Bind the first 24 columns to the log names by position; a wrong count is an error."""
    keep = [c for c in raw.columns if c in extra]
    positional = [c for c in raw.columns if c not in extra]
    if len(positional) != len(LOG_COLUMNS):
        raise ValueError(f"expected {len(LOG_COLUMNS)} log columns, got {len(positional)}")
    renamed = raw.select(*[F.col(f"`{a}`").alias(b) for a, b in zip(positional, LOG_COLUMNS)],
                         *keep)
    return renamed


def prepare(raw: DataFrame, drop_severity: str = "Success", keep_epoch: str | None = None) -> DataFrame:
    """Minute labels and the non-``Success`` lines; every other column unchanged.

    ``keep_epoch`` names an extra column keeping the raw epoch seconds (for
    event-time watermarks).
    """
    lines = raw.where(~F.col("severity").eqNullSafe(drop_severity))
    if keep_epoch:
        lines = lines.withColumn(keep_epoch, F.col("date"))
    return lines.withColumn("date", epoch_minute_label(F.col("date")))


def rule_set(prepared: DataFrame, rules: Sequence[AlertRule] | None = None,
             scope: Sequence[str] = (), key_name: str = "bundle_id") -> DataFrame:
    """Alerts of any number of rules over prepared lines, in one aggregation.

    Each rule's grouping key lands in ``key_name`` (NULL for rules without one).
    """
    return evaluate_rules(prepared, rules or default_log_rules(), scope, key_name=key_name)


def file_alerts(prepared: DataFrame, rules: Sequence[AlertRule] | None = None) -> DataFrame:
    """Per-file alerts: every group is also keyed by ``log_file``."""
    return rule_set(prepared, rules, scope=["log_file"])


def global_minute_alerts(prepared: DataFrame, threshold: int = 10) -> DataFrame:
    alerts = rule_set(prepared, [default_log_rules(threshold)[0]])
    return alerts.select("bucket", "errors")


def global_bundle_hour_alerts(prepared: DataFrame, threshold: int = 10) -> DataFrame:
    alerts = rule_set(prepared, [default_log_rules(threshold)[1]])
    return alerts.select("bundle_id", "bucket", "errors")


def example_rules(threshold: int = 10) -> list[AlertRule]:
    """The two standard rules plus warnings per country and hour."""
    warning = F.lower(F.trim(F.col("severity"))) == "warning"
    return default_log_rules(threshold) + [
        AlertRule("country_warning_hour", warning & F.col("date").isNotNull(),
                  F.substring(F.col("date"), 1, 13), F.col("country_code"), threshold, 0,
                  lambda k, b, e: F.format_string("for country: (%s, %s) warnings: %d", k, b, e)),
    ]


# Runners -----------------------------------------------------------------------

def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare(read_table(spark, base_dir, "app_logs"))


def prepare_job(spark, base_dir):
    return _prepared(spark, base_dir)


def rule_set_job(spark, base_dir):
    """Three rules over ``app_logs`` per file: minute, bundle-hour, country warnings per hour."""
    return rule_set(_prepared(spark, base_dir), example_rules(), scope=["log_file"], key_name="key")


# Reference SQL (DuckDB dialect) -------------------------------------------------

_PREPARED_CTE = """
p AS (
  SELECT * REPLACE (strftime(make_timestamp(CAST(floor(date) AS BIGINT) * 1000000),
                             '%Y-%m-%d %H:%M') AS date)
  FROM app_logs WHERE severity IS DISTINCT FROM 'Success')
"""

PREPARE_SQL = "WITH " + _PREPARED_CTE + " SELECT * FROM p"

MINUTE_ALERTS_GLOBAL_SQL = "WITH " + _PREPARED_CTE + """
SELECT date AS bucket, count(*) - 1 AS errors FROM p WHERE date IS NOT NULL
GROUP BY date HAVING count(*) - 1 > 10
"""

BUNDLE_HOUR_ALERTS_GLOBAL_SQL = "WITH " + _PREPARED_CTE + """
SELECT bundle_id, substr(date, 1, 13) AS bucket, count(*) - 1 AS errors
FROM p WHERE date IS NOT NULL
GROUP BY bundle_id, substr(date, 1, 13) HAVING count(*) - 1 > 10
"""

ALERT_STREAM_SQL = "WITH " + _PREPARED_CTE + """
SELECT 'minute' AS rule, log_file, CAST(NULL AS VARCHAR) AS bundle_id, date AS bucket,
       count(*) - 1 AS errors,
       'for minute: ' || date || ' errors: ' || (count(*) - 1) AS message
FROM p WHERE date IS NOT NULL GROUP BY log_file, date HAVING count(*) - 1 > 10
UNION ALL
SELECT 'bundle_hour', log_file, bundle_id, substr(date, 1, 13), count(*) - 1,
       'for bundle_id: (' || coalesce(bundle_id, 'null') || ', ' || substr(date, 1, 13)
       || ') errors: ' || (count(*) - 1)
FROM p WHERE date IS NOT NULL GROUP BY log_file, bundle_id, substr(date, 1, 13)
HAVING count(*) - 1 > 10
"""


# Streaming runners ---------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    import hashlib

    from sparkwright.session import checkpoint_root

    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/sparkwright/{job}/v2-{tag}"
    return f"{root}/checkpoint", f"{root}/alerts"


def _prepared_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from sparkwright.streaming.sources import table_stream

    return prepare(table_stream(spark, base_dir, "app_logs"))


def alert_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file minute and bundle-hour alerts over ``app_logs`` read as a stream."""
    from sparkwright.streaming.alerts import run_file_alerts

    checkpoint, output = _stream_dirs(spark, "logs_alert_stream", base_dir)
    alerts = run_file_alerts(_prepared_stream(spark, base_dir), default_log_rules(),
                             checkpoint, output)
    return alerts.select("rule", "log_file", "bundle_id", "bucket", "errors", "message")


def minute_alerts_global_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from sparkwright.streaming.alerts import run_global_alerts

    checkpoint, output = _stream_dirs(spark, "logs_minute_alerts_global", base_dir)
    alerts = run_global_alerts(_prepared_stream(spark, base_dir), [default_log_rules()[0]],
                               checkpoint, output)
    return alerts.select("bucket", "errors")


def bundle_hour_alerts_global_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from sparkwright.streaming.alerts import run_global_alerts

    checkpoint, output = _stream_dirs(spark, "logs_bundle_hour_alerts_global", base_dir)
    alerts = run_global_alerts(_prepared_stream(spark, base_dir), [default_log_rules()[1]],
                               checkpoint, output)
    return alerts.select("bundle_id", "bucket", "errors")


def error_streaks(lines: DataFrame, root: str, least: int = 3) -> DataFrame:
    """Sessions that failed at least ``least`` times in a row, over a stream of raw log lines.

    A line is an error unless its severity is exactly 'Success'; at equal times
    successes come first. State and alerts are kept under ``root``.
    """
    error = (~F.col("severity").eqNullSafe("Success")).cast("bigint")
    rule = LineRule("error_streak", F.col("session_id"), F.col("date"), error, functools.partial(Streak, least))
    return run_line_rules(lines, [rule], root).select(
        F.col("key").alias("session_id"), "started", "ended", F.col("lines").alias("errors"))


def session_error_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaks of at least three errors in ``app_logs`` read as a stream."""
    from sparkwright.streaming.sources import table_stream

    root = _stream_dirs(spark, "logs_session_error_streaks", base_dir)[0].removesuffix("/checkpoint")
    return error_streaks(table_stream(spark, base_dir, "app_logs"), root)


SESSION_ERROR_STREAKS_SQL = """
WITH l AS (
  SELECT session_id, date, severity IS DISTINCT FROM 'Success' AS error, row_number() OVER () AS id
  FROM app_logs WHERE session_id IS NOT NULL AND date IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY date, error, id)
            - row_number() OVER (PARTITION BY session_id, error ORDER BY date, error, id) AS run
  FROM l)
SELECT session_id, min(date) AS started, max(date) AS ended, count(*) AS errors
FROM n WHERE error GROUP BY session_id, run HAVING count(*) >= 3
"""
