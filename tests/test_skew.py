"""Results stay whole and exact when one key holds a third of the rows (rows made up for the tests)."""

import datetime as dt

from sparkwright.operators import arrays as ops
from sparkwright.plans import logs
from sparkwright.streaming.rules import default_log_rules


def test_hot_bundle_alerts(spark):
    # Made-up log lines: one bundle carries a third of all lines, all in one minute.
    row = {c: None for c in logs.LOG_COLUMNS}
    lines = []
    for i in range(3000):
        lines.append(dict(row, bundle_id="hot", date=1704067200.0 + (i % 50), severity="Error"))
    for i in range(6000):
        lines.append(dict(row, bundle_id=f"b{i % 600}", date=1704067200.0 + 3600 * (1 + i % 5),
                          severity="Error"))
    df = spark.createDataFrame([[r[c] for c in logs.LOG_COLUMNS] for r in lines], logs.LOG_DDL)
    alerts = logs.rule_set(logs.prepare(df.repartition(16)), default_log_rules())
    got = {(r.rule, r.bundle_id, r.bucket): r.errors for r in alerts.collect()}
    assert got[("minute", None, "2024-01-01 00:00")] == 2999
    assert got[("bundle_hour", "hot", "2024-01-01 00")] == 2999
    assert ("minute", None, "2024-01-01 01:00") in got
    assert not any(k[1] and k[1].startswith("b") for k in got)


def test_hot_matrix(spark):
    cells = spark.createDataFrame([(0, p, p % 7) for p in range(3000)] +
                                  [(m, p, (m + p) % 5) for m in range(1, 500) for p in range(12)],
                                  "matrix_id BIGINT, pos BIGINT, v BIGINT").repartition(16)
    first = ops.zero_first_max(cells).where("matrix_id = 0 AND v_out = 0 AND pos % 7 = 6")
    assert [r.pos for r in first.collect()] == [6]
    after = {r.matrix_id: r.max_after_zero for r in ops.max_after_zero(cells).collect()}
    assert after[0] == 1 and len(after) == 500
