"""How the window changelog settles: what was known when, by the time each update was published.

An update replaces its client's total of a window, so it changes a leaderboard by the difference to the
update before it. Summed up to a moment, the differences give the board as it stood then; summed up
altogether, the final one. No state of the changelog has to be rebuilt for any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.timefmt import parse_duration, shift_micros
from keytally.operators.leaderboard import HOUR_US

MINUTE_US = 60_000_000


def published_changes(topic: DataFrame) -> DataFrame:
    """(window_start, key, publish_ts, change): by how much each update changed its client's total.

    A copy of an update follows it directly and changes the total by 0.
    """
    order = Window.partitionBy("window_start", "key").orderBy("publish_ts", "offset", "partition")
    change = F.col("total") - F.lag("total", 1, 0).over(order)
    return topic.select("window_start", "key", "publish_ts", change.alias("change"))


def settling_report(topic: DataFrame, n: int = 60, k: int = 10) -> DataFrame:
    """Per whole hour h, the lookback leaderboard of [h - n minutes, h] as it stood at h and as it ended up.

    ``seen_total`` and ``final_total`` sum both boards, ``top_kept`` counts the clients among the first
    ``k`` of both (total descending, then key), and ``settled_ts`` is when the range last changed. Hours
    whose range holds no update give no row.
    """
    start = F.unix_micros("window_start")
    first = (F.ceil(start / F.lit(HOUR_US)) * HOUR_US).cast("long")
    last = (F.floor((start + F.lit(n * MINUTE_US)) / F.lit(HOUR_US)) * HOUR_US).cast("long")
    hours = F.explode(F.when(first <= last, F.sequence(first, last, F.lit(HOUR_US))))
    asked = published_changes(topic).withColumn("hour", hours)
    seen = F.unix_micros("publish_ts") <= F.col("hour")
    boards = asked.groupBy("hour", "key").agg(
        F.sum("change").alias("final"), F.sum(F.when(seen, F.col("change"))).alias("seen"),
        F.max("publish_ts").alias("settled_ts"))

    # A client not seen yet has no place on the board of that moment.
    both = F.explode(F.array(F.struct(F.lit("seen").alias("board"), F.col("seen").alias("total")),
                             F.struct(F.lit("final").alias("board"), F.col("final").alias("total"))))
    place = Window.partitionBy("hour", "board").orderBy(F.desc("total"), "key")
    top = (boards.select("hour", "key", both.alias("b")).select("hour", "key", "b.board", "b.total")
                 .where("total is not null").withColumn("place", F.row_number().over(place)).where(F.col("place") <= k))
    kept = (top.groupBy("hour", "key").agg(F.count("*").alias("boards")).where("boards = 2")
               .groupBy("hour").agg(F.count("*").alias("top_kept")))
    totals = boards.groupBy("hour").agg(
        F.coalesce(F.sum("seen"), F.lit(0)).alias("seen_total"), F.sum("final").alias("final_total"),
        F.max("settled_ts").alias("settled_ts"))
    return totals.join(kept, "hour", "left").select(
        F.timestamp_micros("hour").alias("as_of"), "seen_total", "final_total",
        F.coalesce("top_kept", F.lit(0).cast("long")).alias("top_kept"), "settled_ts")


def publish_delay(topic: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per window, when its last update was published and how many seconds after its end that was."""
    end = shift_micros("window_start", parse_duration(size))
    seconds = (F.unix_micros("last_publish_ts") - F.unix_micros("window_end")) / F.lit(1_000_000)
    return (topic.groupBy("window_start").agg(F.max("publish_ts").alias("last_publish_ts"))
                 .withColumn("window_end", end)
                 .select("window_start", "window_end", "last_publish_ts", seconds.alias("delay_seconds")))
