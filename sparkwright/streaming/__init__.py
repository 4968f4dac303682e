"""Structured Streaming jobs: file arrivals, alert rules, change feeds, arrival gates.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into a table partitioned by batch id, overwriting that batch's
partition; a replayed batch therefore rewrites the same rows and a restart
neither loses nor repeats output.
"""

from sparkwright.streaming.rules import AlertRule, default_log_rules, evaluate_rules, rule_events
from sparkwright.streaming.sources import file_arrival_stream, table_stream
from sparkwright.streaming.alerts import (
    read_file_alerts,
    read_global_alerts,
    run_file_alerts,
    run_global_alerts,
    start_file_alerts,
    start_global_alerts,
)
from sparkwright.streaming.line_rules import LineRule, Streak, run_line_rules, start_line_rules
from sparkwright.streaming.change_feed import run_change_feed, start_change_feed
from sparkwright.streaming.gate import (
    completeness_gate,
    gate_state,
    run_arrival_gate,
    start_arrival_feed,
    start_gate,
)

__all__ = [
    "AlertRule", "default_log_rules", "evaluate_rules", "rule_events", "file_arrival_stream",
    "table_stream", "read_file_alerts", "read_global_alerts", "run_file_alerts",
    "run_global_alerts", "start_file_alerts", "start_global_alerts", "run_change_feed",
    "start_change_feed", "completeness_gate", "gate_state", "run_arrival_gate",
    "start_arrival_feed", "start_gate", "LineRule", "Streak", "run_line_rules", "start_line_rules",
]
