"""Late-arriving app events: holding very late events and keeping daily stats current.

Events are grouped into arrival batches of one UTC day of ``arrival_ts``.
The daily table keeps bitmaps of the users and events of each event date.  A
batch merges its own events into those of the dates it touches and overwrites
just these partitions, so no event is read again and untouched history is
never reprocessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions.keys import utc_date
from partylake.session import new_work_dir
from partylake.sources.sinks import path_exists
from partylake.sources.tables import partitions_for, read_table

DAY_MICROS = 86_400_000_000


def lateness_micros(event_ts: Column, arrival_ts: Column) -> Column:
    return F.unix_micros(arrival_ts) - F.unix_micros(event_ts)


def split_late(events: DataFrame, limit_days: float = 7) -> tuple[DataFrame, DataFrame]:
    """(accepted, held): events arriving more than ``limit_days`` after they happened are held.

    An arrival exactly at the limit is accepted.
    """
    limit = int(limit_days * DAY_MICROS)
    late = lateness_micros(F.col("event_ts"), F.col("arrival_ts"))
    tagged = events.withColumn("lateness_seconds", F.floor(late / F.lit(1_000_000)).cast("bigint"))
    return tagged.where(late <= limit), tagged.where(late > limit)


def very_late_check(spark: SparkSession, base_dir: str, limit_days: float = 7) -> DataFrame:
    """Each event marked accepted or held; the two sets are written to separate outputs."""
    events = read_table(spark, base_dir, "user_events").select("event_id", "event_ts", "arrival_ts")
    accepted, held = split_late(events, limit_days)
    root = new_work_dir(spark, "very_late_check")
    accepted.write.mode("overwrite").parquet(f"{root}/accepted")
    held.write.mode("overwrite").parquet(f"{root}/held")
    out = [spark.read.parquet(f"{root}/{name}").withColumn("status", F.lit(name)) for name in ("accepted", "held")]
    return out[0].unionByName(out[1]).select("event_id", "arrival_ts", "status", "lateness_seconds")


def normalised_events(events: DataFrame) -> DataFrame:
    """Event type trimmed and lower-cased; event and arrival dates in UTC."""
    return events.select(
        "event_id", "user_id",
        F.lower(F.regexp_replace(F.col("event_type"), r"^\s+|\s+$", "")).alias("event_type"),
        utc_date(F.col("event_ts")).alias("event_date"),
        utc_date(F.col("arrival_ts")).alias("arrival_date"),
    )


def event_bits(events: DataFrame, *by: str) -> DataFrame:
    """Which users and events there were on each event date, as bitmaps of their IDs.

    A row holds the IDs of one ``bucket`` of 32768: those of users (``kind``
    user), of all events (event) or of one type's events (type).  Bitmaps of
    different batches can be merged, and an ID that comes again changes
    nothing.
    """
    of = lambda kind, value, name=F.lit(None): F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("event_type"), value.alias("id"))
    seen = F.explode(F.array(of("user", F.col("user_id")), of("event", F.col("event_id")), of("type", F.col("event_id"), F.col("event_type"))))
    ids = events.select(*by, "event_date", seen.alias("s")).select(*by, "event_date", "s.*")
    return (ids.withColumn("bucket", F.bitmap_bucket_number("id")).groupBy(*by, "event_date", "kind", "event_type", "bucket")
            .agg(F.bitmap_construct_agg(F.when(F.col("id").isNotNull(), F.bitmap_bit_position("id"))).alias("bits")))


def daily_stats(bits: DataFrame) -> DataFrame:
    """Per event date: distinct users, distinct events and distinct events per type."""
    counts = bits.groupBy("event_date", "kind", "event_type").agg(F.sum(F.bitmap_count("bits")).alias("n"))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    types = F.collect_list(F.when((F.col("kind") == "type") & F.col("event_type").isNotNull(), F.struct("event_type", "n")))
    return counts.groupBy("event_date").agg(of("user").alias("dau"), of("event").alias("events"), F.map_from_entries(types).alias("event_counts"))


def merge_batch(batch: DataFrame, touched: list, table: str) -> None:
    """Merges the bitmaps of one batch into the table, reading and overwriting only the event dates it touches.

    Merging twice changes nothing, so a batch that stopped midway is simply merged again.
    """
    spark = batch.sparkSession
    merged = batch
    if path_exists(spark, table):
        stored = spark.read.schema(batch.schema).parquet(table).where(F.col("event_date").isin(touched))
        both = stored.unionByName(batch)
        if partitions_for(spark, table) == 1:  # one task is enough for the whole table, so nothing need be shuffled
            both = both.coalesce(1)
        merged = (both.groupBy("event_date", "kind", "event_type", "bucket")
                  .agg(F.bitmap_or_agg("bits").alias("bits")).select(*batch.columns))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table)


def late_data_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users and per-type counts kept current batch by batch as events arrive."""
    events = normalised_events(read_table(spark, base_dir, "user_events"))
    root = new_work_dir(spark, "late_data_upsert")
    # A batch is a day of arrivals; what each one adds is worked out in a single pass over the events.
    event_bits(events, "arrival_date").write.partitionBy("arrival_date").parquet(f"{root}/batches")
    batches = spark.read.parquet(f"{root}/batches")
    # Which event dates each arrival day touches: at most one row per (arrival day, event date).
    touches: dict = {}
    for r in batches.select("arrival_date", "event_date").distinct().collect():
        touches.setdefault(r["arrival_date"], []).append(r["event_date"])
    for day in sorted(touches):
        merge_batch(batches.where(F.col("arrival_date") == F.lit(day)).drop("arrival_date"), sorted(touches[day]), f"{root}/daily")
    if not touches:
        return daily_stats(batches.drop("arrival_date"))
    return daily_stats(spark.read.schema(batches.drop("arrival_date").schema).parquet(f"{root}/daily"))
