"""Writers. Every write replaces exactly what the run produces, so reruns are idempotent."""

from sparkwright.sinks.files import (
    append_rows,
    document_sink,
    ensure_table,
    keyed_upsert,
    month_fingerprints,
    month_partitioned_sink,
    publish_monthly,
    replace_empty_table,
    report_document,
    write_table,
)

__all__ = [
    "append_rows", "document_sink", "ensure_table", "keyed_upsert", "month_fingerprints",
    "month_partitioned_sink",
    "publish_monthly", "replace_empty_table", "report_document", "write_table",
]
