"""Streaming jobs: equal to the batch answers, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from keytally import schemas
from keytally.operators import changelog as cl
from keytally.operators import rollup
from keytally.operators.records import keyed_records
from keytally.sources import fs
from keytally.sources.topics import read_table, table_path
from keytally.streaming import jobs, once
from keytally.streaming.common import read_changelog
from tests.conftest import assert_same_rows

CASES = {
    "alltime_count_job": (jobs.alltime_count_job, jobs.ALLTIME_COUNT_JOB_SQL),
    "bucket_ingest_job": (jobs.bucket_ingest_job, jobs.BUCKET_INGEST_JOB_SQL),
    "window_ingest_job": (jobs.window_ingest_job, jobs.WINDOW_INGEST_JOB_SQL),
    "raw_archive_job": (jobs.raw_archive_job, jobs.RAW_ARCHIVE_JOB_SQL),
    "stream_dedup": (jobs.stream_dedup, jobs.STREAM_DEDUP_SQL),
    "stream_hot_key_alert": (jobs.stream_hot_key_alert, jobs.STREAM_HOT_KEY_ALERT_SQL),
    "stream_window_compaction": (jobs.stream_window_compaction, jobs.STREAM_WINDOW_COMPACTION_SQL),
    "stream_leaderboard_refresh": (jobs.stream_leaderboard_refresh, jobs.STREAM_LEADERBOARD_REFRESH_SQL),
    "stream_late_record_split": (jobs.stream_late_record_split, jobs.STREAM_LATE_RECORD_SPLIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, sf, duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.fixture(scope="module")
def odd_duck(data_root):
    from tests.conftest import duck_for

    return duck_for(f"{data_root}/odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql_on_odd_rows(spark, data_root, odd_duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_root}/odd"), odd_duck, sql)


def test_hot_key_alert_low_threshold(spark, sf, duck):
    got = jobs.stream_hot_key_alert(spark, sf, threshold=3)
    assert got.count() > 0
    assert_same_rows(got, duck, jobs.STREAM_HOT_KEY_ALERT_SQL.replace(">= 100", ">= 3"))


def _land_in_parts(spark, src, name, parts, order_col):
    """Copy a table into a new staged topic folder as ``parts`` files, oldest first."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = read_table(spark, src, name)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col(order_col) >= F.lit(a)) & ((F.col(order_col) < F.lit(b)) if i < parts - 1 else F.lit(True))
        df.where(cond).coalesce(1).write.mode("append").parquet(table_path(root, name))
    return root


@pytest.fixture(scope="module")
def staged_raw(spark, data_root):
    # raw_records of sf0.001 cut by offset into 4 files, landed in offset order
    return _land_in_parts(spark, f"{data_root}/sf0.001", "raw_records", 4, "offset")


def _batch_counts(spark, root):
    keyed = keyed_records(read_table(spark, root, "raw_records"))
    return rollup.count_by_key(keyed).withColumnRenamed("count", "total")


def test_alltime_count_over_many_batches(spark, staged_raw):
    from keytally.functions.keys import names_client

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = jobs.alltime_count_job(spark, staged_raw, max_files_per_trigger=1, checkpoint=f"{out}/ck",
                                 output=f"{out}/out")
    want = _batch_counts(spark, staged_raw)
    assert sorted(got.collect()) == sorted(want.collect())
    raw = read_table(spark, staged_raw, "raw_records")
    keyless = raw.where(~names_client("value")).select("partition", "offset").distinct().count()
    assert jobs.skipped_total(spark, f"{out}/out") == keyless > 0


def test_alltime_count_resumes_without_double_counting(spark, data_root):
    src = f"{data_root}/sf0.001"
    raw = read_table(spark, src, "raw_records")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = dt.datetime(2026, 3, 5)
    raw.where(F.col("ts") < cut).write.parquet(table_path(landing, "raw_records"))
    first = jobs.alltime_count_job(spark, landing, checkpoint=f"{state}/ck", output=f"{state}/out")
    first_rows = {r.key: r.total for r in first.collect()}
    raw.where(F.col("ts") >= cut).write.mode("append").parquet(table_path(landing, "raw_records"))
    again = jobs.alltime_count_job(spark, landing, checkpoint=f"{state}/ck", output=f"{state}/out")
    want = _batch_counts(spark, src)
    assert sorted(again.collect()) == sorted(want.collect())
    # the second run's changelog holds only keys whose totals changed
    log = read_changelog(spark, f"{state}/out/changelog", jobs.COUNT_CHANGELOG)
    last = log.agg(F.max("seq")).first()[0]
    changed = {r.key: r.total for r in log.where(F.col("seq") == last).collect()}
    assert changed and all(first_rows.get(k) != v for k, v in changed.items())
    # a third run with no new input changes nothing
    third = jobs.alltime_count_job(spark, landing, checkpoint=f"{state}/ck", output=f"{state}/out")
    assert sorted(third.collect()) == sorted(want.collect())


def test_archive_and_dedup_over_many_batches(spark, staged_raw):
    want = read_table(spark, staged_raw, "raw_records").distinct()
    archived = jobs.raw_archive_job(spark, staged_raw, max_files_per_trigger=1).drop("dt")
    deduped = jobs.stream_dedup(spark, staged_raw, max_files_per_trigger=1)
    for got in (archived, deduped):
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_window_ingest_over_many_batches(spark, data_root):
    staged = _land_in_parts(spark, f"{data_root}/sf0.001", "partials", 3, "offset")
    got = jobs.window_ingest_job(spark, staged, max_files_per_trigger=1)
    want = rollup.window_sum(read_table(spark, staged, "partials"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_late_partial_revises_window(spark):
    # partials of 2 for client a at 0.1 s, 60.1 s, 120.1 s and then, late, 30.1 s, one file each
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 1, 1)
    for i, s in enumerate([0.1, 60.1, 120.1, 30.1]):
        spark.createDataFrame([(0, i, t0 + dt.timedelta(seconds=s), "a", 2)], schemas.PARTIALS) \
             .write.mode("append").parquet(table_path(root, "partials"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.window_ingest_job(spark, root, max_files_per_trigger=1, checkpoint=f"{out}/ck", output=f"{out}/log")
    log = read_changelog(spark, f"{out}/log", jobs.WINDOW_CHANGELOG).orderBy("seq").collect()
    got = [(int((r.window_start - t0).total_seconds()), r.total) for r in log]
    assert got == [(0, 2), (60, 2), (120, 2), (0, 4)]


def test_closed_buckets_in_one_batch(spark):
    # a@1 b@10 a@29.999 a@31 b@45 c@61: buckets 0 and 30 close, the one at 60 stays open
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 1, 1)
    rows = [(0, i, t0 + dt.timedelta(seconds=s), None, "x|" + k)
            for i, (k, s) in enumerate([("a", 1), ("b", 10), ("a", 29.999), ("a", 31), ("b", 45), ("c", 61)])]
    spark.createDataFrame(rows, schemas.RAW_RECORDS).write.parquet(table_path(root, "raw_records"))
    got = sorted((int((r.ts - t0).total_seconds()), r.key, r.n) for r in jobs.bucket_ingest_job(spark, root).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (30, "a", 1), (30, "b", 1)]


def test_cascade_matches_batch_tiers(spark, data_root):
    src = f"{data_root}/sf0.001"
    board = jobs.cascade_job(spark, src)
    assert board.count() > 0
    keyed = keyed_records(read_table(spark, src, "raw_records"), "ts")
    tier1 = rollup.bucket_count(keyed)
    max_ts = read_table(spark, src, "raw_records").agg(F.max("ts")).first()[0]
    closed = tier1.where(F.col("ts") - F.expr("INTERVAL 100 MILLISECONDS") + F.expr("INTERVAL 30 SECONDS") <= F.lit(max_ts))
    tier2 = (closed.groupBy(F.window("ts", "1 minute").start.alias("window_start"), "key")
                   .agg(F.sum("n").alias("total")))
    newest = tier2.agg(F.max("window_start")).first()[0]
    want = (tier2.where(F.col("window_start") >= F.lit(newest - dt.timedelta(minutes=60)))
                 .groupBy("key").agg(F.sum("total").alias("total"))
                 .orderBy(F.col("total").desc(), "key"))
    assert board.collect() == want.collect()


def test_compaction_stream_over_many_batches(spark, data_root):
    staged = _land_in_parts(spark, f"{data_root}/sf0.001", "window_log", 3, "seq")
    got = jobs.stream_window_compaction(spark, staged, max_files_per_trigger=1)
    want = cl.latest_per_window(read_table(spark, staged, "window_log"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_bucket_ingest_over_many_batches_never_overcounts(spark, staged_raw):
    got = {(r.ts, r.key): r.n for r in jobs.bucket_ingest_job(spark, staged_raw, max_files_per_trigger=1).collect()}
    exact = {(r.ts, r.key): r.n for r in rollup.bucket_count(
        keyed_records(read_table(spark, staged_raw, "raw_records"), "ts")).collect()}
    assert got and set(got) <= set(exact)
    assert all(n <= exact[k] for k, n in got.items())


def test_archive_restart_writes_no_record_twice(spark, data_root):
    src = f"{data_root}/sf0.001"
    raw = read_table(spark, src, "raw_records")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.where(F.col("offset") < 200).write.parquet(table_path(landing, "raw_records"))
    jobs.raw_archive_job(spark, landing, checkpoint=f"{state}/ck", output=f"{state}/out")
    # the next part repeats some records of the first as redeliveries
    raw.where(F.col("offset") >= 190).write.mode("append").parquet(table_path(landing, "raw_records"))
    out = jobs.raw_archive_job(spark, landing, checkpoint=f"{state}/ck", output=f"{state}/out")
    assert out.count() == out.select("partition", "offset").distinct().count() == raw.select(
        "partition", "offset").distinct().count()


def test_leaderboard_refresh_resumes_from_saved_state(spark, data_root):
    from keytally.operators import leaderboard as lb

    src = f"{data_root}/sf0.001"
    log = read_table(spark, src, "window_log")
    as_of = log.agg(F.max("window_start")).first()[0]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mid = log.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    log.where(F.col("seq") <= mid).write.parquet(table_path(landing, "window_log"))
    jobs.stream_leaderboard_refresh(spark, landing, as_of=as_of, n=600, checkpoint=f"{state}/ck",
                                    output=f"{state}/out")
    log.where(F.col("seq") > mid).write.mode("append").parquet(table_path(landing, "window_log"))
    got = jobs.stream_leaderboard_refresh(spark, landing, as_of=as_of, n=600, checkpoint=f"{state}/ck",
                                          output=f"{state}/out")
    want = lb.lookback_leaderboard(log, lb.Lookback.of(as_of, 600))
    assert got.collect() == want.collect() and len(want.collect()) > 0


def test_upsert_reapplied_batch_changes_nothing(spark, sf):
    from keytally.plans import state_tables as st
    from keytally.sources import tables as vt

    log = read_table(spark, sf, "window_log")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    st.compact_window_log(log.where(F.col("seq") <= 60000), target)
    updates = log.where(F.col("seq") > 60000)
    once = sorted(st.upsert(updates, target, ["window_start", "key"], st.WINDOW_STATE, st._window_part()).collect())
    twice = sorted(st.upsert(updates, target, ["window_start", "key"], st.WINDOW_STATE, st._window_part()).collect())
    assert once == twice == sorted(cl.latest_per_window(log).select(*st.WINDOW_STATE.fieldNames()).collect())
    version, parts = vt.current_version(spark, target)
    assert version == 3 and parts


def test_replayed_batch_changes_no_total(spark, staged_raw):
    import os

    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.alltime_count_job(spark, staged_raw, max_files_per_trigger=1, checkpoint=f"{state}/ck",
                                   output=f"{state}/out")
    before = sorted(first.collect())
    # as if both queries had stopped after publishing their last batch but before committing it
    for query in ("records", "totals"):
        commits = f"{state}/ck/{query}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            if os.path.exists(f"{commits}/{name}"):
                os.remove(f"{commits}/{name}")
    again = jobs.alltime_count_job(spark, staged_raw, max_files_per_trigger=1, checkpoint=f"{state}/ck",
                                   output=f"{state}/out")
    assert sorted(again.collect()) == before == sorted(_batch_counts(spark, staged_raw).collect())


def test_late_split_over_many_batches_equals_batch(spark, staged_raw):
    from keytally.operators import lateness

    got = jobs.stream_late_record_split(spark, staged_raw, max_files_per_trigger=1)
    want = lateness.late_record_split(read_table(spark, staged_raw, "raw_records"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.where("is_late").count() > 0


def test_hot_key_alert_over_many_batches_never_overcounts(spark, staged_raw):
    got = {(r.window_start, r.key): r["count"]
           for r in jobs.stream_hot_key_alert(spark, staged_raw, threshold=2, max_files_per_trigger=1).collect()}
    exact = {(r.window_start, r.key): r["count"] for r in rollup.window_count(
        keyed_records(read_table(spark, staged_raw, "raw_records"), "ts")).collect()}
    assert got and all(2 <= c <= exact[k] for k, c in got.items())


def test_generated_stream_can_be_counted(spark):
    from keytally.sources.generate import generate_stream

    assert jobs.running_counts(generate_stream(spark)).isStreaming


def test_counter_keeps_running_with_a_trigger(spark, staged_raw):
    from keytally.streaming.common import topic_stream

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = topic_stream(spark, table_path(staged_raw, "raw_records"), schemas.RAW_RECORDS, 1)
    queries = jobs.start_alltime_count(stream, f"{out}/out", f"{out}/ck", trigger={"processingTime": "1 second"},
                                       name="counter-under-test")
    try:
        assert [q.name for q in queries] == ["counter-under-test-records", "counter-under-test"]
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert sorted(jobs.alltime_totals(spark, f"{out}/out").collect()) == sorted(_batch_counts(spark, staged_raw).collect())


def test_restarts_publish_no_bucket_or_alert_twice(spark, data_root):
    src = f"{data_root}/sf0.001"
    raw = read_table(spark, src, "raw_records")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mid = raw.agg(F.expr("percentile(offset, 0.5)")).first()[0]
    raw.where(F.col("offset") <= mid).write.parquet(table_path(landing, "raw_records"))
    for _ in range(2):
        jobs.bucket_ingest_job(spark, landing, checkpoint=f"{state}/b/ck", output=f"{state}/b/out")
        jobs.stream_hot_key_alert(spark, landing, threshold=1, checkpoint=f"{state}/a/ck", output=f"{state}/a/out")
        raw.where(F.col("offset") > mid).write.mode("append").parquet(table_path(landing, "raw_records"))
    buckets = jobs.bucket_ingest_job(spark, landing, checkpoint=f"{state}/b/ck", output=f"{state}/b/out")
    alerts = jobs.stream_hot_key_alert(spark, landing, threshold=1, checkpoint=f"{state}/a/ck",
                                       output=f"{state}/a/out")
    assert buckets.count() == buckets.select("ts", "key").distinct().count() > 0
    assert alerts.count() == alerts.select("window_start", "key").distinct().count() > 0


def test_copies_count_once_however_late(spark):
    # lines of clients a and b; each later run brings new lines and copies of all earlier ones
    landing, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    t0 = dt.datetime(2024, 1, 1)
    rows = [(p, i, t0 + dt.timedelta(hours=i), None, f"x|{'ab'[i % 2]}") for p in (0, 1) for i in (0, 1, 2, 5, 6, 9)]
    for upto in (2, 6, 9):
        part = [r for r in rows if r[1] <= upto]
        spark.createDataFrame(part, schemas.RAW_RECORDS).write.mode("append").parquet(table_path(landing, "raw_records"))
        total = jobs.alltime_count_job(spark, landing, checkpoint=f"{state}/n/ck", output=f"{state}/n/out")
        kept = jobs.raw_archive_job(spark, landing, checkpoint=f"{state}/r/ck", output=f"{state}/r/out")
        want = {k: sum(r[4][-1] == k for r in part) for k in "ab"}
        assert {r.key: r.total for r in total.collect()} == want
        assert sorted((r.partition, r.offset) for r in kept.collect()) == sorted(r[:2] for r in part)
    seen = spark.read.parquet(f"{state}/n/out/seen/seq=2").collect()
    assert sorted(tuple(r) for r in seen) == [(p, a, b) for p in (0, 1) for a, b in ((0, 2), (5, 6), (9, 9))]


def test_offset_ranges_across_chunks(spark):
    n = once._CHUNK
    offsets = [0, 1, n - 1, n, n + 1, 3 * n]
    ranges = once.merge_ranges(once.offset_ranges(spark.createDataFrame([(0, o) for o in offsets], "partition int, offset long")))
    assert sorted(tuple(r) for r in ranges.collect()) == [(0, 0, 1), (0, n - 1, n + 1), (0, 3 * n, 3 * n)]
    again = spark.createDataFrame([(p, o) for p in (0, 1) for o in (*offsets, 2, 2 * n)], "partition int, offset long")
    fresh = once.unseen(again, ranges).collect()
    assert sorted(tuple(r) for r in fresh) == [(0, 2), (0, 2 * n), *((1, o) for o in sorted((*offsets, 2, 2 * n)))]


def test_cascade_keeps_running_with_a_trigger(spark):
    # a@0 and c@120 first; b@200 and c@400 close later windows
    root, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    t0 = dt.datetime(2024, 1, 1)

    def land(*lines):
        rows = [(0, s, t0 + dt.timedelta(seconds=s), None, f"x|{k}") for k, s in lines]
        spark.createDataFrame(rows, schemas.RAW_RECORDS).coalesce(1).write.mode("append").parquet(table_path(root, "raw_records"))

    land(("a", 0), ("c", 120))
    queries = jobs.cascade_job(spark, root, folder=folder, trigger={"processingTime": "1 second"})
    try:
        boards = []
        for lines in ((), (("b", 200), ("c", 400))):
            if lines:
                land(*lines)
            for query in queries:
                query.processAllAvailable()
            boards.append({r.key: r.total for r in jobs.cascade_leaderboard(spark, folder).collect()})
    finally:
        for query in queries:
            query.stop()
    assert boards == [{"a": 1}, {"a": 1, "b": 1, "c": 1}]


def test_upserts_of_two_writers_both_stay(spark, monkeypatch):
    from keytally.plans import state_tables as st
    from keytally.sources import tables as vt

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"

    def put(key, seq):
        return st.upsert(spark.createDataFrame([(key, 1, seq)], "key string, total long, seq long"), target, ["key"],
                         st.COUNT_STATE, F.lit("all"))

    put("a", 1)
    commit, others = vt.replace_partitions, ["b"]

    def interrupted(*args):
        if others:
            put(others.pop(), 2)  # another writer commits between this one's read and commit
        return commit(*args)

    monkeypatch.setattr(vt, "replace_partitions", interrupted)
    assert sorted(r.key for r in put("c", 3).collect()) == ["a", "b", "c"]


def _lines(spark, root, *records):
    """Land lines (offset, seconds, client) of one topic partition as a new file."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(0, o, t0 + dt.timedelta(seconds=s), None, f"x|{k}") for o, s, k in records]
    spark.createDataFrame(rows, schemas.RAW_RECORDS).coalesce(1).write.mode("append").parquet(table_path(root, "raw_records"))


def test_a_second_run_into_the_same_output_takes_in_what_is_new(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    jobs_of_lines = {"alltime": jobs.alltime_count_job, "buckets": jobs.bucket_ingest_job, "archive": jobs.raw_archive_job,
                     "dedup": jobs.stream_dedup, "late": jobs.stream_late_record_split,
                     "alerts": lambda *a, **k: jobs.stream_hot_key_alert(*a, threshold=1, **k)}
    for first in (0, 10):
        _lines(spark, root, *[(o, 60 * o, "ab"[o % 2]) for o in range(first, first + 10)])
        got = {name: job(spark, root, output=f"{out}/{name}") for name, job in jobs_of_lines.items()}
    assert {r.key: r.total for r in got["alltime"].collect()} == {"a": 10, "b": 10}
    for name in ("archive", "dedup", "late"):
        assert sorted(r.offset for r in got[name].collect()) == list(range(20))
    # the newest record's bucket and window stay open
    assert got["buckets"].count() == got["buckets"].select("ts").distinct().count() == 19
    assert got["alerts"].count() == got["alerts"].select("window_start").distinct().count() == 19


def test_a_second_run_of_the_window_changelog_keeps_the_newest_totals(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    t0 = dt.datetime(2024, 1, 1)
    for upto in (3, 4):
        for o in range(upto - 3 if upto == 3 else 3, upto):
            spark.createDataFrame([(0, o, t0, "a", 10)], schemas.PARTIALS).write.mode("append").parquet(table_path(root, "partials"))
        got = jobs.window_ingest_job(spark, root, max_files_per_trigger=1, output=f"{out}/log")
        assert [r.total for r in got.collect()] == [10 * upto]


def test_an_output_accepts_no_other_checkpoint(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _lines(spark, root, (0, 0, "a"))
    assert jobs.stream_dedup(spark, root, checkpoint=f"{out}/ck").count() == 1
    _lines(spark, root, (1, 1, "a"))
    assert jobs.stream_dedup(spark, root, checkpoint=f"{out}/ck").count() == 2  # its output lies with it
    for checkpoint, output in (("new", "ck/output"), ("ck", "new")):
        with pytest.raises(ValueError, match="checkpoint"):
            jobs.stream_dedup(spark, root, checkpoint=f"{out}/{checkpoint}", output=f"{out}/{output}")


def test_window_counts_lie_in_tables_and_not_in_memory(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    t0 = dt.datetime(2024, 1, 1)
    counts = []
    for run in range(4):
        _lines(spark, root, (2 * run, 60 * run, "a"), (2 * run + 1, 60 * run + 10, "a"), (0, 0, "a"))
        partials = [(0, o, t0 + dt.timedelta(seconds=o % 2), "a", 1) for o in range(run + 1)]
        spark.createDataFrame(partials, schemas.PARTIALS).write.mode("append").parquet(table_path(root, "partials"))
        counts.append(sorted(r.n for r in jobs.bucket_ingest_job(spark, root, output=f"{out}/buckets").collect()))
        totals = jobs.window_ingest_job(spark, root, output=f"{out}/windows").collect()
        assert [r.total for r in totals] == [run + 1]  # copies of earlier partials add nothing
    assert counts == [[], [2], [2, 2], [2, 2, 2]]
    for job in ("buckets", "windows"):
        assert not fs.exists(spark, f"{out}/{job}/_checkpoint/state")  # Spark's state store


def test_tables_of_counts_do_not_pile_up(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for o in range(5):
        _lines(spark, root, (o, 60 * o, "a"))
    assert jobs.bucket_ingest_job(spark, root, max_files_per_trigger=1, output=out).count() == 4
    assert fs.list_names(spark, f"{out}/_checkpoint/open") == ["seq=2", "seq=3", "seq=4"]


def test_partials_beyond_the_retention_leave_totals_alone(spark):
    # one partial of client a now, one a day and an hour later, then a late one for the first window
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 1, 1)
    for i, hours in enumerate((0, 25, 50, 0)):
        spark.createDataFrame([(0, i, t0 + dt.timedelta(hours=hours), "a", 2)], schemas.PARTIALS) \
             .write.mode("append").parquet(table_path(root, "partials"))
    got = jobs.window_ingest_job(spark, root, max_files_per_trigger=1).collect()
    assert sorted((r.window_start - t0, r.total) for r in got) == [(dt.timedelta(hours=h), 2) for h in (0, 25, 50)]


def test_cascade_keeps_no_counts_in_memory(spark):
    root, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _lines(spark, root, (0, 0, "a"), (1, 40, "a"), (2, 90, "b"), (0, 0, "a"))
    assert [tuple(r) for r in jobs.cascade_job(spark, root, folder=folder).collect()] == [("a", 2)]
    for tier in ("tier1", "tier2"):
        assert not fs.exists(spark, f"{folder}/checkpoints/{tier}/state")  # Spark's state store


def test_cascade_tasks_grow_with_the_batch(spark, monkeypatch):
    from keytally.operators import records

    monkeypatch.setattr(records, "ROWS_PER_TASK", 10)
    root, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _lines(spark, root, *[(i, i, f"c{i % 50}") for i in range(400)], (0, 0, "c0"))
    board = jobs.cascade_job(spark, root, folder=folder)
    assert sum(r.total for r in board.collect()) == 390  # the last bucket is still open
    for table in ("tier1/open", "tier2/totals"):
        files = fs.list_names(spark, f"{folder}/checkpoints/{table}/seq=0")
        assert sum(f.startswith("part-") for f in files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
