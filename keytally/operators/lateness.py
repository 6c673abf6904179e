"""Arrival-order questions per topic partition: lateness, idle gaps, watermark loss.

They all need, for each record, what came before it in its partition's
offset order: the previous record and the largest ts so far. A window over
a whole topic partition would put it in one task, and one partition may
hold a large share of all rows. Instead offsets are cut into chunks of
``chunk`` offsets:

1. copies are collapsed by a hash aggregate (combined map-side, so even a
   record delivered very many times costs one row per task), and the
   distinct records are shuffled by (partition, chunk);
2. within a chunk, a window gives the previous row and the running max;
3. a small per-chunk summary (last offset, its ts, max ts), windowed over
   the chunks of each partition, gives what came before each chunk;
4. a join on (partition, chunk) combines the two.

The chunk summary is aggregated straight from the records, so it combines
map-side and only a few rows per chunk cross the network; copies change
none of its maxima.

The result is the same for any chunk size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.timefmt import floor_time, parse_duration

DEFAULT_CHUNK = 1 << 17


def partition_history(records: DataFrame, *cols: str, chunk: int = DEFAULT_CHUNK,
                      copies: bool = False) -> DataFrame:
    """Distinct records (partition, offset, ts, *cols) with what preceded each in its partition.

    Adds ``prev_offset`` and ``prev_ts`` (the record just before in offset
    order) and ``prev_max_ts`` (largest ts among all earlier offsets); all
    null for a partition's first record. With ``copies`` it also counts the
    delivered copies of each record.
    """
    extra = [c for c in cols if c not in ("partition", "offset", "ts")]
    narrow = records.select("partition", "offset", "ts", *extra)
    if copies:
        distinct = narrow.groupBy("partition", "offset", "ts", *extra).agg(F.count(F.lit(1)).alias("copies"))
        extra = extra + ["copies"]
    else:
        distinct = narrow.distinct()
    base = distinct.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("long"))
    w_in = Window.partitionBy("partition", "_chunk").orderBy("offset")
    inner = (base.withColumn("_lag_off", F.lag("offset").over(w_in))
                 .withColumn("_lag_ts", F.lag("ts").over(w_in))
                 .withColumn("_run_max", F.max("ts").over(w_in.rowsBetween(Window.unboundedPreceding, -1))))
    chunks = (records.select("partition", "offset", "ts")
                     .withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("long"))
                     .groupBy("partition", "_chunk").agg(
        F.max("offset").alias("_last_off"), F.max_by("ts", "offset").alias("_last_ts"),
        F.max("ts").alias("_cmax")))
    w_c = Window.partitionBy("partition").orderBy("_chunk")
    carry = chunks.select(
        "partition", "_chunk",
        F.lag("_last_off").over(w_c).alias("_c_off"),
        F.lag("_last_ts").over(w_c).alias("_c_ts"),
        F.max("_cmax").over(w_c.rowsBetween(Window.unboundedPreceding, -1)).alias("_c_max"))
    joined = inner.join(carry, ["partition", "_chunk"], "inner")
    first_in_chunk = F.col("_lag_off").isNull()
    return joined.select(
        "partition", "offset", "ts", *extra,
        F.when(first_in_chunk, F.col("_c_off")).otherwise(F.col("_lag_off")).alias("prev_offset"),
        F.when(first_in_chunk, F.col("_c_ts")).otherwise(F.col("_lag_ts")).alias("prev_ts"),
        F.greatest("_run_max", "_c_max").alias("prev_max_ts"))


def late_flag(size_us: int):
    """is_late: the record's bucket is older than the newest bucket already opened."""
    return F.coalesce(floor_time("ts", size_us) < floor_time("prev_max_ts", size_us), F.lit(False))


def late_record_split(raw: DataFrame, size: str = "30 seconds", cols: tuple[str, ...] = (),
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Distinct records with ``is_late``: bucket(ts) < largest bucket of earlier offsets.

    ``cols`` carries further record columns (such as key) through.
    """
    size_us = parse_duration(size)
    hist = partition_history(raw, *cols, chunk=chunk)
    return hist.select("partition", "offset", "ts", *cols, late_flag(size_us).alias("is_late"))


def write_late_records(flagged: DataFrame, location: str) -> None:
    """Append the late records of a flagged table to a side table partitioned by partition."""
    (flagged.where(F.col("is_late")).drop("is_late")
            .write.mode("append").partitionBy("partition").parquet(location))


def watermark_delay_loss(raw: DataFrame, delays_seconds=(0, 60, 300, 3600, 21600),
                         chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records a per-partition watermark of each delay would drop as late.

    A record is dropped for delay d when ts < (largest earlier ts) - d. One
    history pass serves all delays.
    """
    hist = partition_history(raw, chunk=chunk)
    u, m = F.unix_micros("ts"), F.unix_micros("prev_max_ts")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, d in enumerate(delays_seconds):
        aggs.append(F.sum(F.when(u < m - F.lit(int(d) * 1_000_000), 1).otherwise(0)).cast("long")
                    .alias(f"_d{i}"))
    counts = hist.agg(*aggs)
    stack = ", ".join(f"{int(d)}L, _d{i}" for i, d in enumerate(delays_seconds))
    return (counts.selectExpr("_n", f"stack({len(delays_seconds)}, {stack}) as (delay_seconds, dropped)")
                  .select("delay_seconds", "dropped",
                          (F.col("dropped") / F.col("_n")).cast("double").alias("share")))


def idle_gaps(raw: DataFrame, threshold: str = "30 seconds", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Consecutive records of a partition more than ``threshold`` apart in ts."""
    thr_us = parse_duration(threshold)
    hist = partition_history(raw, chunk=chunk)
    gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return (hist.where(F.col("prev_offset").isNotNull() & (gap_us > F.lit(thr_us)))
                .select("partition", F.col("prev_offset").alias("from_offset"),
                        F.col("offset").alias("to_offset"), F.col("prev_ts").alias("from_ts"),
                        F.col("ts").alias("to_ts"),
                        (gap_us / F.lit(1_000_000.0)).cast("double").alias("gap_seconds")))


def offset_gaps(raw: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Maximal runs of offsets missing between a partition's smallest and largest offset."""
    hist = partition_history(raw.select("partition", "offset", F.lit(None).cast("timestamp").alias("ts")),
                             chunk=chunk)
    return (hist.where(F.col("offset") - F.col("prev_offset") > 1)
                .select("partition", (F.col("prev_offset") + 1).alias("gap_start"),
                        (F.col("offset") - 1).alias("gap_end"),
                        (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def partition_summary(raw: DataFrame, size: str = "30 seconds", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per partition: rows, distinct records, offset range, missing offsets, ts range, late records."""
    size_us = parse_duration(size)
    hist = partition_history(raw, chunk=chunk, copies=True)
    return (hist.groupBy("partition").agg(
                F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
                F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
                F.sum(late_flag(size_us).cast("long")).alias("late"))
            .select("partition", "rows", "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                    "min_ts", "max_ts", "late"))


def late_lag_quantiles(raw: DataFrame, size: str = "30 seconds", probabilities=(0.5, 0.9, 0.99, 1.0),
                       accuracy: int = 10000, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """How far behind its partition's newest earlier record each late record is, as quantiles.

    Lag is ``prev_max_ts - ts`` in seconds over records flagged late with
    ``size`` buckets; ``percentile_approx`` gives each quantile within a rank
    error of about 1/accuracy. A delay at the q-quantile keeps that share of
    late records from being dropped by a per-partition watermark.
    """
    size_us = parse_duration(size)
    hist = partition_history(raw, chunk=chunk)
    lag = ((F.unix_micros("prev_max_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias("lag")
    probs = [float(p) for p in probabilities]
    values = (hist.where(late_flag(size_us)).select(lag)
                  .agg(F.percentile_approx("lag", probs, accuracy).alias("_v")))
    return (values.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                                                 F.col("_v").alias("lag_seconds"))).alias("_z"))
                  .select(F.col("_z.q").cast("double").alias("q"),
                          F.col("_z.lag_seconds").cast("double").alias("lag_seconds")))
