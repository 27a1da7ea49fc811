"""Health of probe devices and delays of the topic's readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.encoding import MS_PER_DAY, MS_PER_HOUR, day_of_millis, day_of_timestamp, utf8
from tidewater.operators.probes import MESSAGE_KEY, parse_messages
from tidewater.operators.quantiles import exact_median, join_keys

HOUR = 3_600_000_000
BLOCK = 10_000  # offsets that one step of a reader is matched with at a time


def checked_messages(log: DataFrame) -> DataFrame:
    """One row for each message: device, time (µs), day, stored (copies in the log), rejected and delay (µs from collecting to
    storing, null for rejected messages and for those without a collect time)."""
    stored = log.groupBy(*MESSAGE_KEY).agg(F.first("timestamp").alias("timestamp"), F.first("key").alias("key"), F.first("value").alias("value"),
                                           F.count(F.lit(1)).alias("stored"))
    parsed = parse_messages(stored, dedupe=False, keep=("key", "stored"))
    time, collected = F.unix_micros("timestamp"), F.col("_e.collectTime")
    delay = F.when(F.col("reason").isNull() & (collected != ""), time - collected.try_cast("decimal(20,0)") * 1000)
    return parsed.select(utf8("key").alias("device"), time.alias("time"), day_of_timestamp(F.col("timestamp")).alias("day"), "stored",
                         F.col("reason").isNotNull().cast("int").alias("rejected"), delay.alias("delay"))


def device_health(messages: DataFrame) -> DataFrame:
    """A row for each device and day of ``checked_messages``; messages without a key form one device.

    Pauses are found hour by hour, then between the hours of a device, so that a busy device is spread over many tasks.
    """
    hourly = Window.partitionBy("device", "hour").orderBy("time")
    hours = (messages.withColumn("hour", F.col("time") - F.pmod("time", F.lit(HOUR)))
             .withColumn("pause", F.col("time") - F.lag("time").over(hourly)).groupBy("device", "day", "hour")
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max("pause").alias("pause"), F.count(F.lit(1)).alias("n"),
                  F.sum("stored").alias("stored"), F.sum("rejected").alias("rejected")))
    before = F.col("first") - F.lag("last").over(Window.partitionBy("device").orderBy("hour"))
    days = (hours.withColumn("pause", F.greatest("pause", before)).groupBy("device", "day")
            .agg(F.sum("n").alias("n_messages"), (F.sum("stored") - F.sum("n")).alias("n_redelivered"), F.sum("rejected").alias("n_rejected"),
                 F.max("pause").alias("longest_silence_us")))
    delays = exact_median(messages, ["device", "day"], "delay")
    return join_keys(days, delays, ["device", "day"], "left").select(*days.columns, (F.col("median") / 1000).alias("median_delay_ms"))


def device_occupancy(stays: DataFrame) -> DataFrame:
    """The busiest moment of each device and day on which a stay begins: dev_no, day, peak and peak_at (ms).

    ``stays`` has dev_no, mac_address, start_time and end_time (ms, both included). Stays with a null or with their start after
    their end are skipped. Overlapping stays of one address become one. Arrivals and departures are then added up hour by hour,
    each hour beginning with the number left by the earlier ones, so that a busy device is spread over many tasks.
    """
    told = (stays.filter("start_time <= end_time and dev_no is not null and mac_address is not null")
            .select("dev_no", F.lower("mac_address").alias("mac"), F.col("start_time").alias("start"), F.col("end_time").alias("end")))
    days = told.select("dev_no", (F.col("start") - F.pmod("start", F.lit(MS_PER_DAY))).alias("at")).distinct()
    earlier = Window.partitionBy("dev_no", "mac").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = Window.partitionBy("dev_no", "mac").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce((F.col("start") > F.max("end").over(earlier)).cast("int"), F.lit(1))
    whole = (told.withColumn("apart", apart).withColumn("run", F.sum("apart").over(runs)).groupBy("dev_no", "mac", "run")
             .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    turns = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("n")))
    moments = (whole.select("dev_no", F.inline(turns)).unionByName(days.withColumn("n", F.lit(0))).groupBy("dev_no", "at").agg(F.sum("n").alias("n"))
               .withColumn("hour", F.col("at") - F.pmod("at", F.lit(MS_PER_HOUR))))
    before = Window.partitionBy("dev_no").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("dev_no", "hour").agg(F.sum("n").alias("n")).select("dev_no", "hour", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("left"))
    within = Window.partitionBy("dev_no", "hour").orderBy("at")
    present = (moments.join(hours, ["dev_no", "hour"]).withColumn("present", F.col("left") + F.sum("n").over(within))
               .withColumn("day", F.col("at") - F.pmod("at", F.lit(MS_PER_DAY))))
    peaks = present.groupBy("dev_no", "day").agg(F.max("present").alias("peak"), F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_at"))
    return peaks.join(days.withColumnRenamed("at", "day"), ["dev_no", "day"]).select("dev_no", day_of_millis("day").alias("day"), "peak", "peak_at")


def delivery_delay(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How long the messages of each hour waited for each group of readers, and how many are unread.

    A commit reads what earlier ones left, so the commits of a group make steps over the offsets, and each message falls on one
    step at most. Steps are cut into blocks of offsets for the join.
    """
    place = ["topic", "partition"]
    messages = (log.groupBy(*MESSAGE_KEY).agg(F.first("timestamp").alias("timestamp"))
                .withColumn("hour", F.date_trunc("hour", "timestamp")))
    ends = messages.groupBy(*place).agg(F.min("offset").alias("least"), F.max("offset").alias("most"))
    past = (Window.partitionBy("group_id", *place).orderBy("committed_at", F.col("next_offset").desc())
            .rowsBetween(Window.unboundedPreceding, -1))
    steps = (commits.join(ends, place).withColumn("low", F.greatest("least", F.max("next_offset").over(past)))
             .withColumn("high", F.least(F.col("most") + 1, "next_offset")).filter("high > low"))
    blocks = F.sequence(F.expr(f"low div {BLOCK}"), F.expr(f"(high - 1) div {BLOCK}"))
    steps = steps.select("group_id", *place, "committed_at", "low", "high", F.explode(blocks).alias("block"))
    read = (messages.withColumn("block", F.expr(f"offset div {BLOCK}")).join(steps, [*place, "block"]).filter("offset >= low and offset < high")
            .select("group_id", "topic", "hour", (F.unix_micros("committed_at") - F.unix_micros("timestamp")).alias("delay")))
    keys = ["group_id", "topic", "hour"]
    delays = read.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_read"), F.max("delay").alias("max_delay_us"))
    hours = messages.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("n_messages"))
    groups = commits.select("group_id", "topic").distinct()
    return (groups.join(hours, "topic").join(delays, keys, "left").join(exact_median(read, keys, "delay", "median_delay_us"), keys, "left")
            .select(*keys, "n_messages", (F.col("n_messages") - F.coalesce("n_read", F.lit(0))).alias("n_unread"), "median_delay_us", "max_delay_us"))
