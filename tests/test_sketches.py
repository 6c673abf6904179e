"""Approximate jobs stay within their stated error of the exact answers (computed in DuckDB)."""

from __future__ import annotations

import math

from keytally.plans import leaderboards, sketches
from keytally.plans._sql import KEYED_RECORDS, floor_ms
from tests.conftest import duck_rows


def test_approx_distinct_keys_per_window(spark, sf, duck):
    got = {r[0]: r[1] for r in sketches.approx_distinct_keys_per_window(spark, sf).collect()}
    exact = dict(duck_rows(duck, f"""SELECT {floor_ms("ts", 60000)} AS w, count(DISTINCT key)
        FROM ({KEYED_RECORDS}) GROUP BY 1"""))
    assert {k.replace(tzinfo=None) if k.tzinfo else k for k in exact} == set(got)
    errs = []
    for w, e in exact.items():
        a = got[w.replace(tzinfo=None) if w.tzinfo else w]
        if e <= 100:
            assert a == e
        assert abs(a - e) <= 0.05 * e
        errs.append(abs(a - e) / e)
    assert sum(errs) / len(errs) <= 0.02


def test_approx_distinct_estimates_beyond_sketch_size(spark, sf, duck):
    # A sketch of 64 registers must estimate, not count, windows with more keys.
    from keytally.operators.sketches import approx_distinct_per_window
    from keytally.operators.records import keyed_records
    from keytally.sources.topics import read_table

    keyed = keyed_records(read_table(spark, sf, "raw_records"), "ts")
    got = approx_distinct_per_window(keyed, "1 day", log_size=6).collect()
    exact = dict(duck_rows(duck, f"""SELECT {floor_ms("ts", 86400000)}, count(DISTINCT key)
        FROM ({KEYED_RECORDS}) GROUP BY 1"""))
    for w, a in got:
        e = exact[w]
        assert abs(a - e) <= 0.6 * e


def test_approx_heavy_hitters(spark, sf, duck):
    phi, eps = 0.01, 0.001
    got = dict(sketches.approx_heavy_hitters(spark, sf, phi, eps).collect())
    exact = dict(duck_rows(duck, f"SELECT key, count(*) FROM ({KEYED_RECORDS}) GROUP BY key"))
    n = sum(exact.values())
    for k, c in exact.items():
        if c >= phi * n:
            assert k in got
        if c < (phi - eps) * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= eps * n


def test_approx_heavy_hitters_coarse_eps(spark, sf, duck):
    # eps = 0.05 keeps 20 counters per task, so the summary really prunes.
    phi, eps = 0.08, 0.05
    got = dict(sketches.approx_heavy_hitters(spark, sf, phi, eps).collect())
    exact = dict(duck_rows(duck, f"SELECT key, count(*) FROM ({KEYED_RECORDS}) GROUP BY key"))
    n = sum(exact.values())
    for k, c in exact.items():
        if c >= phi * n:
            assert k in got
        if c < (phi - eps) * n:
            assert k not in got
    for k, est in got.items():
        assert 0 <= exact[k] - est <= eps * n


def test_approx_lookback_top_k(spark, sf, duck):
    k, eps = 10, 0.001
    got = dict(sketches.approx_lookback_top_k(spark, sf, k=k, eps=eps).collect())
    exact = dict(duck_rows(duck, leaderboards.RAW_LOOKBACK_LEADERBOARD_SQL))
    m = sum(exact.values())
    assert len(got) == min(k, len(exact))
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    for key, est in got.items():
        assert exact[key] >= kth - eps * m
        assert abs(est - exact[key]) <= eps * m


def test_client_activity_quantiles(spark, sf, duck):
    counts = sorted(r[0] for r in duck_rows(duck, f"SELECT count(*) FROM ({KEYED_RECORDS}) GROUP BY key"))
    kk = len(counts)
    got = sketches.client_activity_quantiles(spark, sf).collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 0.999]
    for q, value in got:
        lo = sum(1 for c in counts if c < value)
        hi = sum(1 for c in counts if c <= value)
        target = q * kk
        assert lo - 0.01 * kk <= target <= hi + 0.01 * kk or math.isclose(target, lo)


def test_late_lag_quantiles(spark, sf, duck):
    from keytally.plans import topic_health

    lags = sorted(r[0] for r in duck_rows(duck, f"""SELECT (epoch_us(prev_max) - epoch_us(ts)) / 1e6
        FROM {topic_health._HISTORY} WHERE {topic_health._IS_LATE}"""))
    got = topic_health.late_lag_quantiles(spark, sf).collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 1.0]
    n = len(lags)
    for q, value in got:
        lo = sum(1 for x in lags if x < value - 1e-9)
        hi = sum(1 for x in lags if x <= value + 1e-9)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert got[-1].lag_seconds == lags[-1]


def _exact_lookbacks(duck, lookbacks):
    """Exact distinct clients per (hour's end, lookback)."""
    return {(h.replace(tzinfo=None), n): e for n in lookbacks for h, e in duck_rows(duck, f"""
        WITH k AS (SELECT DISTINCT key, {floor_ms("ts", 3600000)} AS hour FROM ({KEYED_RECORDS})),
        asked AS (SELECT DISTINCT hour + INTERVAL 1 HOUR AS h FROM k)
        SELECT h, count(DISTINCT key) FROM asked JOIN k ON hour >= h - INTERVAL {n} HOUR AND hour < h GROUP BY h""")}


def test_distinct_clients_of_lookbacks(spark, sf, duck):
    from keytally.streaming.audience import distinct_clients_job

    exact = _exact_lookbacks(duck, (1, 24, 168))
    got = {(r.as_of, r.hours): r.approx_keys for r in distinct_clients_job(spark, sf).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - e) / e for k, e in exact.items()]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02


def test_late_lines_reach_their_hour_after_a_restart(spark):
    import datetime as dt
    import tempfile

    from keytally import schemas
    from keytally.sources.topics import table_path
    from keytally.streaming.audience import distinct_clients_job

    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    t0 = dt.datetime(2024, 1, 1)
    runs = [[(0, "a"), (10, "a"), (20, ""), (70, "b"), (200, "a")], [(30, "late"), (200, "c"), (0, "a")]]
    for run in runs:
        rows = [(0, i, t0 + dt.timedelta(minutes=m), None, k and f"x|{k}") for i, (m, k) in enumerate(run)]
        spark.createDataFrame(rows, schemas.RAW_RECORDS).write.mode("append").parquet(table_path(root, "raw_records"))
        got = distinct_clients_job(spark, root, lookbacks=(1, 3), output=f"{out}/hours")
    # clients by hour: 0 has a, late and the empty one; 1 has b; 3 has a and c
    assert {((r.as_of - t0).seconds // 3600, r.hours): r.approx_keys for r in got.collect()} == {
        (1, 1): 3, (2, 1): 1, (4, 1): 2, (1, 3): 3, (2, 3): 4, (4, 3): 3}
