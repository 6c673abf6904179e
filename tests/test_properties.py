"""Laws of the counters on generated rows (hypothesis): tiers add up, compaction is stable."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keytally import schemas
from keytally.operators import changelog as cl
from keytally.operators import lateness as late
from keytally.operators import rollup
from keytally.operators.records import keyed_records

T0 = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# made-up lines for the test: a few clients, odd delimiters, nulls and empty lines
lines = st.one_of(st.sampled_from(["GET|/a|10.0.0.1", "x|B", "x|b|", "|", "", None, "a||", " c ", "x|é"]),
                  st.text(alphabet="ab| ", max_size=6))
records = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 400), lines),
                   min_size=1, max_size=60)


def _raw(spark, rows):
    seen, data = {}, []
    for p, o, s, v in rows:
        # a record (partition, offset) keeps its first line and time; repeats are copies
        seen.setdefault((p, o), (s, v))
        s0, v0 = seen[(p, o)]
        data.append((p, o, T0 + dt.timedelta(seconds=s0), None, v0))
    return spark.createDataFrame(data, schemas.RAW_RECORDS)


@SETTINGS
@given(rows=records)
def test_buckets_add_up_to_counts(spark, rows):
    keyed = keyed_records(_raw(spark, rows), "ts")
    counts = {r.key: r["count"] for r in rollup.count_by_key(keyed).collect()}
    per_key = {}
    for r in rollup.bucket_count(keyed).collect():
        per_key[r.key] = per_key.get(r.key, 0) + r.n
    assert per_key == counts


@SETTINGS
@given(rows=records)
def test_two_tiers_equal_one_step(spark, rows):
    keyed = keyed_records(_raw(spark, rows), "ts")
    buckets = rollup.bucket_count(keyed).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())
    tiers = rollup.window_sum(buckets, "1 minute").select("window_start", "key", "total")
    direct = rollup.window_count(keyed, "1 minute").select("window_start", "key", F.col("count").alias("total"))
    assert sorted(tiers.collect()) == sorted(direct.collect())


@SETTINGS
@given(rows=records)
def test_repartitioning_changes_nothing(spark, rows):
    raw = _raw(spark, rows)
    a = late.late_record_split(raw, chunk=4).collect()
    b = late.late_record_split(raw.repartition(5), chunk=1000).collect()
    assert sorted(a) == sorted(b)


updates = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 3), st.sampled_from(["a", "b", ""]),
                             st.integers(0, 9)), min_size=1, max_size=40)


@SETTINGS
@given(rows=updates)
def test_repeated_changelog_rows_change_nothing(spark, rows):
    uniq = {}
    for seq, w, k, total in rows:
        uniq.setdefault((seq, w, k), total)
    data = [(seq, T0 + dt.timedelta(minutes=w), T0 + dt.timedelta(minutes=w + 1), k, t) for (seq, w, k), t in uniq.items()]
    log = spark.createDataFrame(data, schemas.WINDOW_LOG)
    once = sorted(cl.latest_per_window(log).collect())
    assert once == sorted(cl.latest_per_window(log.unionByName(log)).collect())
    assert once == sorted(cl.latest_per_window(cl.latest_per_window(log).select(*log.columns)).collect())
