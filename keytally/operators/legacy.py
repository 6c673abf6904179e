"""Exact reproductions of the original counters' answers, for comparison with ours.

Legacy tier-1 clock
-------------------
Per topic partition, records in offset order drive one bucket clock ``L``
(in units of the interval ``I``, ``lam = L / I``). The first record sets
``lam = floor(ts / I) + 1``. A record with ``ts > L`` flushes: the open
counts are emitted stamped ``L - I + 100 ms``, the clock moves one interval
(``lam += 1``) and the record starts the new counts. Otherwise it is counted
if ``ts >= L - I`` and dropped if older. The counts open at the end are
never emitted. With ``a = ceil(ts / I)`` a record flushes exactly when
``lam < a``, so the clock obeys ``lam' = lam + [lam < a]``.

That recurrence is sequential, but a run of records maps an entry clock
``lam`` to ``lam + #{thresholds > lam}`` for a set of distinct integer
thresholds that depends only on the run. The thresholds come in few
contiguous intervals, so each chunk of offsets is summarised by a handful
of rows. The job therefore runs in three distributed steps:

1. per (partition, chunk): the threshold intervals of the chunk;
2. per partition: fold the chunk summaries to get each chunk's entry clock
   (one small row per chunk interval);
3. per (partition, chunk): replay the chunk from its entry clock and count
   per (clock, key); then drop each partition's still-open last bucket.

No step holds a whole topic partition in one task.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.timefmt import parse_duration
from keytally.operators.leaderboard import Lookback, order_by_total
from keytally.session import ship_by_value

ship_by_value(__name__)

STAMP_OFFSET_US = 100_000
DEFAULT_CHUNK = 1 << 16

_INTERVALS = "partition int, chunk long, first_offset long, first_ts_us long, lo long, hi long"
_ENTRIES = "partition int, chunk long, entry long, final long"
_COUNTS = "partition int, lam long, key string, n long"


def _ceil_div(x: np.ndarray, d: int) -> np.ndarray:
    return -((-x) // d)


def threshold_intervals(a_values) -> list[list[int]]:
    """The chunk's thresholds as sorted disjoint runs [lo, hi].

    After the records so far, an entry clock ``lam`` has become
    ``lam + #{t > lam}``. The next record with bucket end ``a`` adds the
    threshold ``t = min{lam : lam + #{t' > lam} >= a}``, which is never
    already present.
    """
    runs: list[list[int]] = []
    for a in a_values:
        above = 0
        t = None
        for k in range(len(runs) - 1, -1, -1):
            lo, hi = runs[k]
            if a > hi + above:
                t = a - above
                break
            above += hi - lo + 1
        if t is None:
            t = a - above
        i = bisect.bisect_left(runs, [t, t])
        joins_left = i > 0 and runs[i - 1][1] == t - 1
        joins_right = i < len(runs) and runs[i][0] == t + 1
        if joins_left and joins_right:
            runs[i - 1][1] = runs[i][1]
            del runs[i]
        elif joins_left:
            runs[i - 1][1] = t
        elif joins_right:
            runs[i][0] = t
        else:
            runs.insert(i, [t, t])
    return runs


def advance(lam: int, runs) -> int:
    """Clock after a chunk with threshold runs ``runs``, entered at ``lam``."""
    return lam + sum(max(0, hi - max(lam, lo - 1)) for lo, hi in runs)


def _chunk_summaries(interval_us: int):
    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        ts_us = pdf["ts_us"].to_numpy(dtype="int64")
        runs = threshold_intervals(_ceil_div(ts_us, interval_us).tolist())
        first = pdf.iloc[0]
        return pd.DataFrame({
            "partition": [int(first["partition"])] * max(1, len(runs)),
            "chunk": [int(first["chunk"])] * max(1, len(runs)),
            "first_offset": [int(first["offset"])] * max(1, len(runs)),
            "first_ts_us": [int(ts_us[0])] * max(1, len(runs)),
            "lo": [r[0] for r in runs] or [None],
            "hi": [r[1] for r in runs] or [None],
        })

    return summarize


def _fold_entries(interval_us: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "lo"])
        first_ts = int(pdf.loc[pdf["first_offset"].idxmin(), "first_ts_us"])
        lam = first_ts // interval_us + 1
        chunks, entries = [], []
        for chunk, rows in pdf.groupby("chunk", sort=True):
            chunks.append(int(chunk))
            entries.append(lam)
            runs = [(int(lo), int(hi)) for lo, hi in zip(rows["lo"], rows["hi"]) if pd.notna(lo)]
            lam = advance(lam, runs)
        part = int(pdf["partition"].iloc[0])
        return pd.DataFrame({"partition": [part] * len(chunks), "chunk": chunks, "entry": entries,
                             "final": [lam] * len(chunks)})

    return fold


def _replay(interval_us: int):
    def replay(recs: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        if recs.empty or entry.empty:
            return pd.DataFrame({"partition": [], "lam": [], "key": [], "n": []})
        recs = recs.sort_values("offset")
        ts_us = recs["ts_us"].to_numpy(dtype="int64")
        a_values = _ceil_div(ts_us, interval_us)
        lam = int(entry["entry"].iloc[0])
        clock = np.empty(len(a_values), dtype="int64")
        for j, a in enumerate(a_values.tolist()):
            if lam < a:
                lam += 1
            clock[j] = lam
        flushed = np.diff(np.concatenate(([int(entry["entry"].iloc[0])], clock))) > 0
        kept = flushed | (ts_us >= (clock - 1) * interval_us)
        out = pd.DataFrame({"lam": clock[kept], "key": recs["key"].to_numpy()[kept]})
        out = out.groupby(["lam", "key"], sort=False).size().reset_index(name="n")
        out.insert(0, "partition", int(recs["partition"].iloc[0]))
        return out

    return replay


def legacy_clock_bucket_count(keyed: DataFrame, interval: str = "30 seconds",
                              chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Tier-1 counts exactly as the legacy per-partition bucket clock emits them.

    ``keyed`` holds distinct keyed records (partition, offset, ts, key).
    """
    interval_us = parse_duration(interval)
    recs = (keyed.select("partition", "offset", F.unix_micros("ts").alias("ts_us"), "key")
                 .withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("long")))
    summaries = recs.groupBy("partition", "chunk").applyInPandas(_chunk_summaries(interval_us), _INTERVALS)
    entries = summaries.groupBy("partition").applyInPandas(_fold_entries(interval_us), _ENTRIES)
    counts = (recs.groupBy("partition", "chunk")
                  .cogroup(entries.groupBy("partition", "chunk"))
                  .applyInPandas(_replay(interval_us), _COUNTS))
    finals = entries.select("partition", "final").distinct()
    totals = counts.groupBy("partition", "lam", "key").agg(F.sum("n").alias("n"))
    emitted = totals.join(finals, "partition").where(F.col("lam") < F.col("final"))
    stamp = F.timestamp_micros((F.col("lam") - 1) * F.lit(interval_us) + F.lit(STAMP_OFFSET_US))
    return emitted.select("partition", stamp.alias("ts"), "key", F.col("n").cast("long").alias("n"))


def legacy_leaderboard(log: DataFrame, as_of, n: int = 60, unit: str = "1 minute",
                       limit: int | None = None) -> DataFrame:
    """The original lookback answer, reproduced on a changelog ordered by ``seq``.

    It seeks to the first update of a window starting at or after the range
    start, reads on in ``seq`` order counting every window up to the range
    end (late updates to older windows included), and stops at the first
    batch holding a newer window. The last update read per (window, key)
    wins; totals are summed per key. No update at or after the start gives
    an empty answer, as the original aborted.
    """
    rng = Lookback.of(as_of, n, unit, True)
    ws = F.col("window_start")
    seek = log.where(ws >= F.lit(rng.start)).agg(F.min("seq")).first()[0]
    if seek is None:
        return log.sparkSession.createDataFrame([], "key string, total bigint")
    stop = log.where((F.col("seq") >= seek) & (ws > F.lit(rng.end))).agg(F.min("seq")).first()[0]
    read = log.where((F.col("seq") >= seek) & (ws <= F.lit(rng.end)))
    if stop is not None:
        read = read.where(F.col("seq") < stop)
    last = read.groupBy("window_start", "key").agg(F.max_by("total", "seq").alias("total"))
    return order_by_total(last.groupBy("key").agg(F.sum("total").alias("total")), limit)


__all__ = ["legacy_clock_bucket_count", "legacy_leaderboard", "threshold_intervals", "advance"]
