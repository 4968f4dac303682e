"""Sources, sinks and streams: round trips, idempotent reruns and restarts."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from sparkwright.functions.csv import CSV_WRITE
from sparkwright.functions.notifications import body_for_key, notification_keys
from sparkwright.plans import logs, reviews, trips
from sparkwright.sinks.files import document_sink, keyed_upsert
from sparkwright.streaming.alerts import run_file_alerts, run_global_alerts
from sparkwright.streaming.change_feed import run_change_feed
from sparkwright.streaming.gate import completeness_gate, run_arrival_gate
from sparkwright.streaming.rules import default_log_rules
from sparkwright.streaming.sources import file_arrival_stream


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_document_sink_overwrites_and_keeps_nulls(spark):
    target = os.path.join(scratch(), "docs")
    df = spark.createDataFrame([(0, None), (1, "a")], "index BIGINT, content STRING")
    document_sink(df, target)
    document_sink(df, target)
    lines = [json.loads(line) for p in glob.glob(target + "/part-*") for line in open(p)]
    assert sorted(lines, key=lambda d: d["index"]) == [{"index": 0, "content": None},
                                                        {"index": 1, "content": "a"}]


def test_keyed_upsert_replaces_whole_items(spark):
    path = os.path.join(scratch(), "metrics")
    keyed_upsert(spark.createDataFrame([(2018, 1, 1.0), (2018, 2, 2.0)], "year INT, month INT, x DOUBLE"), path)
    keyed_upsert(spark.createDataFrame([(2018, 2, 5.0)], "year INT, month INT, x DOUBLE"), path)
    got = sorted(tuple(r) for r in trips.read_keyed(spark, path).collect())
    assert got == [(2018, 1, 1.0), (2018, 2, 5.0)]


def test_month_split_years_and_bad_text(spark):
    rows = [("2015-12-31T23:59:59",), ("2016-01-01 00:00:00",), ("2020-12-31T23:59:59",),
            ("2021-01-01T00:00:00",), ("",), ("not recorded",), ("2016-02-30T00:00:00",)]
    schema = "departure STRING, " + ", ".join(
        f"{c} {'BIGINT' if c.endswith('_id') else 'STRING' if c in ('return_time', 'departure_name', 'return_name') else 'DOUBLE'}"
        for c in trips.TRIP_COLUMNS)
    df = spark.createDataFrame([r + (None,) * len(trips.TRIP_COLUMNS) for r in rows], schema)
    got = [(r.year, r.month) for r in trips.month_split(df).orderBy("departure").collect()]
    assert got == [(2016, 1), (2020, 12)]


def test_gate_requires_all_three_names(spark):
    keys = ["7-2018/main.csv", "7-2018/main.csv", "7-2018/departure.csv", "7-2018/return.csv",
            "12-2018/main.csv", "12-2018/departure.csv", "bad/key"]
    df = spark.createDataFrame([(k,) for k in keys], "object_key STRING")
    got = {(r.year, r.month): (r.ready, r.missing) for r in completeness_gate(df).collect()}
    assert got == {(2018, 7): (True, []), (2018, 12): (False, ["return.csv"])}


def test_notifications_read_every_record_and_restart_adds_nothing(spark):
    root = scratch()
    keys = ["1-2018/main.csv", "1-2018/departure.csv", "1-2018/return.csv", "2-2018/main.csv"]
    msgs = spark.createDataFrame([(1, keys[:3]), (2, keys[3:]), (3, keys[:1])],
                                 "message_id BIGINT, keys ARRAY<STRING>")
    msgs = msgs.select("message_id", F.to_json(F.struct(F.transform(
        "keys", lambda k: F.struct(body_for_key(k).alias("body"))).alias("Records"))).alias("message"))
    assert notification_keys(msgs).count() == 5
    msgs.write.json(f"{root}/queue")
    stream = spark.readStream.schema("message_id BIGINT, message STRING").json(f"{root}/queue")
    first = run_arrival_gate(stream, f"{root}/arrivals", f"{root}/cp")
    stream = spark.readStream.schema("message_id BIGINT, message STRING").json(f"{root}/queue")
    again = run_arrival_gate(stream, f"{root}/arrivals", f"{root}/cp")
    assert spark.read.parquet(f"{root}/arrivals").count() == 5
    got = {(r.month, r.ready) for r in again.collect()}
    assert got == {(1, True), (2, False)} == {(r.month, r.ready) for r in first.collect()}


def _log_line(bundle, epoch, severity="Error"):
    # Made-up SDK log line for the test.
    row = {c: None for c in logs.LOG_COLUMNS}
    row.update(bundle_id=bundle, date=float(epoch), severity=severity, error_code="E1")
    return [row[c] for c in logs.LOG_COLUMNS]


def test_alert_streams_per_file_and_global(spark):
    root = scratch()
    landing = f"{root}/landing"
    minute = 1704067200
    # 7 lines of one minute in each of two files: 14 lines together, 7 per file.
    for name in ("a", "b"):
        lines = [_log_line("com.x", minute + i) for i in range(7)]
        lines.append(_log_line("com.x", minute + 9, "Success"))
        df = spark.createDataFrame(lines, logs.LOG_DDL)
        df.coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{root}/tmp-{name}")
        part = glob.glob(f"{root}/tmp-{name}/part-*.csv")[0]
        os.makedirs(landing, exist_ok=True)
        os.rename(part, f"{landing}/{name}.csv")
    stream = logs.prepare(file_arrival_stream(spark, landing, logs.LOG_DDL))
    per_file = run_file_alerts(stream, default_log_rules(5), f"{root}/cp1", f"{root}/out1")
    assert sorted((r.rule, os.path.basename(r.log_file), r.errors) for r in per_file.collect()) == [
        ("bundle_hour", "a.csv", 6), ("bundle_hour", "b.csv", 6),
        ("minute", "a.csv", 6), ("minute", "b.csv", 6)]
    stream = logs.prepare(file_arrival_stream(spark, landing, logs.LOG_DDL))
    overall = run_global_alerts(stream, default_log_rules(10), f"{root}/cp2", f"{root}/out2")
    got = sorted((r.rule, r.bucket, r.errors, r.message) for r in overall.collect())
    assert got == [("bundle_hour", "2024-01-01 00", 13,
                    "for bundle_id: (com.x, 2024-01-01 00) errors: 13"),
                   ("minute", "2024-01-01 00:00", 13, "for minute: 2024-01-01 00:00 errors: 13")]
    stream = logs.prepare(file_arrival_stream(spark, landing, logs.LOG_DDL))
    again = run_global_alerts(stream, default_log_rules(10), f"{root}/cp2", f"{root}/out2")
    assert again.count() == 2


def test_prepare_keeps_other_spellings_and_null_severity(spark):
    lines = [_log_line("b", 60, s) for s in ["Success", "SUCCESS", " Success", None, "Error"]]
    got = logs.prepare(spark.createDataFrame(lines, logs.LOG_DDL)).collect()
    assert [r.severity for r in got] == ["SUCCESS", " Success", None, "Error"]
    assert {r.date for r in got} == {"1970-01-01 00:01"}


def test_change_feed_rerun_emits_nothing(spark):
    root = scratch()
    spark.createDataFrame([(1, "a"), (2, None)], "id INT, s STRING").write.parquet(f"{root}/src")
    for _ in range(2):
        stream = spark.readStream.schema("id INT, s STRING").parquet(f"{root}/src")
        run_change_feed(stream, "raw", f"{root}/feed", f"{root}/cp", "action", "is_update", "row_id")
    feed = spark.read.parquet(f"{root}/feed").collect()
    assert len(feed) == 2 and {r.action for r in feed} == {"INSERT"}
    assert all(len(r.row_id) == 40 for r in feed) and len({r.row_id for r in feed}) == 2
    spark.createDataFrame([(3, "c")], "id INT, s STRING").write.mode("append").parquet(f"{root}/src")
    stream = spark.readStream.schema("id INT, s STRING").parquet(f"{root}/src")
    run_change_feed(stream, "raw", f"{root}/feed", f"{root}/cp", "action", "is_update", "row_id")
    assert spark.read.parquet(f"{root}/feed").count() == 3


def test_reviews_clean_small(spark):
    # Made-up reviews for the test.
    rows = [("r1", "\U0001F600\U0001F680", 5, "2022-01-02T00:00:00"),
            ("r2", " fine 中文 \U0001F970 ", None, None),
            ("r1", "\U0001F600\U0001F680", 5, "2022-01-02T00:00:00"),
            ("r3", None, 1, "2022-01-01T00:00:00")]
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)],
                               "index BIGINT, review_id STRING, content STRING, score INT, at STRING")
    got = [tuple(r) for r in reviews.clean(df).collect()]
    assert got == [(1, "r2", " fine  \U0001F970 ", "-", "-"), (3, "r3", "-", "1", "2022-01-01T00:00:00"),
                   (0, "r1", "", "5", "2022-01-02T00:00:00")]


def test_trips_export_is_not_parsed_again_to_read_its_months(spark):
    root = scratch()
    names = trips.MAIN_DDL.replace("departure TIMESTAMP_NTZ", "departure STRING")

    def split(export, *departures):
        rows = [(at, None, i, 'A "1"\nB' if i % 2 else None, *[None] * 10) for i, at in enumerate(departures)]
        spark.createDataFrame(rows, names).withColumnsRenamed(trips.EXPORT_HEADINGS).write.options(**CSV_WRITE).csv(f"{root}/{export}")
        found = trips.split_export(spark, f"{root}/{export}", f"{root}/store")
        assert not any(f"/{export}/" in path for path in found.inputFiles())
        return sorted((r.year, r.month, r.departure_id, r.departure_name) for r in found.collect())

    may = "2017-05-01T10:00:00"
    assert split("first", may, may, "2020-12-31 23:59:59", "2015-12-31 23:59:59", None, "") == [
        (2017, 5, 0, None), (2017, 5, 1, 'A "1"\nB'), (2020, 12, 2, None)]
    assert split("second", may) == [(2017, 5, 0, None)]  # the store keeps December, which this export lacks
    assert split("none", "2015-01-01 00:00:00") == []


def test_json_report_keeps_sections_without_entries_and_odd_texts(spark):
    from sparkwright.sinks.files import report_document

    def written(rows, names):
        path = f"{scratch()}/doc.json"
        report_document(spark.createDataFrame(rows, "report STRING, position INT, note STRING"), path, names=names)
        [part] = glob.glob(f"{path}/part-*")
        return json.load(open(part))

    # Made-up notes with signs that JSON escapes.
    rows = [('b"]', 2, "x"), ('b"]', 1, 'a "quoted"\nline'), ('b"]', 2, "x")]
    assert written(rows, ["a", "c"]) == {
        "a": [], 'b"]': [{"position": 1, "note": 'a "quoted"\nline'}, *[{"position": 2, "note": "x"}] * 2], "c": []}
    assert written([], []) == {}


def test_positional_columns_and_wrong_counts(spark):
    import pytest

    from sparkwright.plans import apps

    raw = spark.createDataFrame([tuple(range(24)) + ("f",)],
                                ", ".join(f"c{i} INT" for i in range(24)) + ", log_file STRING")
    named = logs.name_columns(raw)
    assert named.columns == logs.LOG_COLUMNS + ["log_file"] and named.first().date == 23
    with pytest.raises(ValueError):
        logs.name_columns(raw.drop("c0"))
    with pytest.raises(ValueError):
        apps.conform(raw)


def test_global_alerts_with_watermark_stop_counting_evicted_buckets(spark):
    root = scratch()
    landing = f"{root}/landing"
    os.makedirs(landing)
    minute = 1704067200
    batches = {
        "a": [_log_line("com.x", minute + i) for i in range(12)],
        "b": [_log_line("com.x", minute + 30)] + [_log_line("com.y", minute + 3 * 3600 + i)
                                                   for i in range(12)],
        "c": [_log_line("com.x", minute + 40)],
        "d": [_log_line("com.x", minute + 50)],
    }
    for n, (name, lines) in enumerate(batches.items()):
        out = f"{root}/tmp-{name}"
        spark.createDataFrame(lines, logs.LOG_DDL).coalesce(1).write.option("header", "true").csv(out)
        target = f"{landing}/{name}.csv"
        os.rename(glob.glob(f"{out}/part-*.csv")[0], target)
        os.utime(target, (1_700_000_000 + n * 100, 1_700_000_000 + n * 100))

    def stream():
        raw = file_arrival_stream(spark, landing, logs.LOG_DDL, max_files_per_trigger=1)
        return logs.prepare(raw, keep_epoch="epoch")

    rules = default_log_rules(10)
    exact = run_global_alerts(stream(), rules, f"{root}/cp1", f"{root}/out1")
    bounded = run_global_alerts(stream(), rules, f"{root}/cp2", f"{root}/out2", watermark="1 hour")
    exact_rows = {(r.rule, r.bucket): r.errors for r in exact.collect()}
    bounded_rows = {(r.rule, r.bucket): r.errors for r in bounded.collect()}
    # 15 lines in the first minute: all count without a watermark; the last one
    # arrives after the watermark passed the minute and its counter was evicted.
    assert exact_rows[("minute", "2024-01-01 00:00")] == 14
    assert bounded_rows[("minute", "2024-01-01 00:00")] == 13
    assert exact_rows[("minute", "2024-01-01 03:00")] == bounded_rows[("minute", "2024-01-01 03:00")] == 11


def test_alert_service_picks_up_new_files(spark):
    from sparkwright.streaming.alerts import read_global_alerts, start_global_alerts

    root = scratch()
    landing = f"{root}/landing"
    os.makedirs(landing)

    def land(name, lines):
        out = f"{root}/tmp-{name}"
        spark.createDataFrame(lines, logs.LOG_DDL).coalesce(1).write.option("header", "true").csv(out)
        os.rename(glob.glob(f"{out}/part-*.csv")[0], f"{landing}/{name}.csv")

    rules = default_log_rules(10)
    land("a", [_log_line("com.x", 1704067200 + i) for i in range(8)])
    query = start_global_alerts(logs.prepare(file_arrival_stream(spark, landing, logs.LOG_DDL)),
                                rules, f"{root}/cp", f"{root}/out", processing_time="1 second")
    try:
        query.processAllAvailable()
        assert read_global_alerts(spark, f"{root}/out", rules).count() == 0
        land("b", [_log_line("com.x", 1704067230 + i) for i in range(8)])
        query.processAllAvailable()
        got = {(r.rule, r.errors) for r in read_global_alerts(spark, f"{root}/out", rules).collect()}
        assert got == {("minute", 15), ("bundle_hour", 15)}
    finally:
        query.stop()


def test_arrival_feed_as_a_service(spark):
    from sparkwright.streaming.gate import gate_state, start_arrival_feed

    root = scratch()
    queue = f"{root}/queue"
    schema = "message_id BIGINT, message STRING"

    def send(message_id, keys):
        body = spark.createDataFrame([(message_id, keys)], "message_id BIGINT, keys ARRAY<STRING>")
        body = body.select("message_id", F.to_json(F.struct(F.transform(
            "keys", lambda k: F.struct(body_for_key(k).alias("body"))).alias("Records"))).alias("message"))
        body.coalesce(1).write.mode("append").json(queue)

    send(1, ["3-2019/main.csv", "3-2019/return.csv"])
    query = start_arrival_feed(spark.readStream.schema(schema).json(queue), f"{root}/arrivals",
                               f"{root}/cp", processing_time="1 second")
    try:
        query.processAllAvailable()
        assert [tuple(r) for r in gate_state(spark, f"{root}/arrivals").collect()] == [
            (2019, 3, False, ["departure.csv"])]
        send(2, ["3-2019/departure.csv"])
        query.processAllAvailable()
        assert [tuple(r) for r in gate_state(spark, f"{root}/arrivals").collect()] == [
            (2019, 3, True, [])]
    finally:
        query.stop()


def test_malformed_notifications_yield_nothing(spark):
    # Made-up queue messages for the test, most of them deliberately broken.
    good = '{"Records": [{"body": "{\\"Records\\": [{\\"s3\\": {\\"object\\": {\\"key\\": \\"1-2020/main.csv\\"}}}]}"}]}'
    msgs = spark.createDataFrame([
        (1, good), (2, "not json"), (3, '{"Records": []}'), (4, '{"Other": 1}'),
        (5, '{"Records": [{"body": "not json either"}]}'), (6, None),
        (7, '{"Records": [{"body": "{\\"Records\\": [{\\"s3\\": {}}]}"}]}'),
    ], "message_id BIGINT, message STRING")
    assert [tuple(r) for r in notification_keys(msgs).collect()] == [(1, "1-2020/main.csv")]


def test_months_are_released_once_over_several_runs(spark, tmp_path):
    split = spark.createDataFrame([(2018, 5, 300.0, 60.0, None, 9.0), (2018, 6, 30.0, 30.0, 3.0, 3.0)],
                                  "year INT, month INT, distance_m DOUBLE, duration_sec DOUBLE, "
                                  "avg_speed_kmh DOUBLE, air_temperature_c DOUBLE")
    queue, root = tmp_path / "queue", str(tmp_path / "store")
    queue.mkdir()

    def run(n, *keys):
        # Made-up notifications, one message for each run.
        bodies = [{"body": json.dumps({"Records": [{"s3": {"object": {"key": k}}}]})} for k in keys]
        (queue / f"{n}.json").write_text(json.dumps({"message_id": n, "message": json.dumps({"Records": bodies})}))
        stream = spark.readStream.schema("message_id BIGINT, message STRING").json(str(queue))
        return {(r.month, r.distance_day_m, r.speed_day) for r in trips.release_on_arrival(stream, split, root).collect()}

    assert run(1, "5-2018/main.csv", "5-2018/return.csv", "6-2018/main.csv") == set()
    assert run(2, "5-2018/departure.csv") == {(5, 10.0, 0.0)}
    written = sorted(glob.glob(f"{root}/_metrics/**/*.parquet", recursive=True))
    assert run(3, "5-2018/departure.csv") == {(5, 10.0, 0.0)}
    assert sorted(glob.glob(f"{root}/_metrics/**/*.parquet", recursive=True)) == written
    assert [r.month for r in spark.read.parquet(f"{root}/_waiting").collect()] == [6]
