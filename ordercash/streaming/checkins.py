"""Structured Streaming jobs over handheld check-ins.

Handhelds sync files of check-in events into a landing folder; each file
holds rows in arrival (``sync_time``) order. Two jobs read that folder as a
stream:

* visits: one row per visit with check-in, check-out and customer;
* hourly counts: events, reps and GPS failures per branch, check type and
  hour of the event.

Rows may arrive days after the event and files may repeat rows, and both
must count exactly once, whatever the delay. So the stream keeps no state and
no watermark. Each micro-batch first stores its different rows by event day
and batch, in partitions of its own: a batch replayed after a restart
overwrites what it wrote before. Then the days it touched are computed anew
from all their stored rows, without repeats, and replaced in the result
table. Nothing is added to stored sums, so a write that broke off half-way is
mended by the replay. The work of a batch grows with the days it touches, not
with the table. A visit spanning midnight keeps one partial per day, merged
when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercash.functions.dates import minute_boundaries, trunc_ntz
from ordercash.functions.text import norm_key
from ordercash.sources.schemas import SCHEMAS

CHECK_IN = "IO"
CHECK_OUT = "OO"


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of check-in files as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["checkins"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


# ------------------------------------------------------------------ visits


def visit_partials(rows: DataFrame) -> DataFrame:
    """Per visit_id: mergeable partial aggregates of a set of check-in rows."""
    ct = F.col("check_type")
    return rows.groupBy("visit_id", F.to_date("update_time").alias("day")).agg(
        F.min("branch_id").alias("branch_id"), F.min("slsper_id").alias("slsper_id"),
        F.min(F.when(F.col("cust_id").isNotNull(),
                     F.struct(F.col("update_time").alias("t"), norm_key("cust_id").alias("c")))).alias("first_cust"),
        F.min(F.when(ct == CHECK_IN, F.col("update_time"))).alias("check_in"),
        F.max(F.when(ct == CHECK_OUT, F.col("update_time"))).alias("check_out"),
        F.max(ct.isin(CHECK_IN, CHECK_OUT)).alias("is_visit"),
        F.min("check_type").alias("first_type"))


def merge_visit_partials(partials: DataFrame) -> DataFrame:
    """Partials of the same visit combined into one."""
    return partials.groupBy("visit_id").agg(
        F.min("branch_id").alias("branch_id"), F.min("slsper_id").alias("slsper_id"),
        F.min("first_cust").alias("first_cust"), F.min("check_in").alias("check_in"),
        F.max("check_out").alias("check_out"), F.max("is_visit").alias("is_visit"),
        F.min("first_type").alias("first_type"))


def merge_visits(partials: DataFrame) -> DataFrame:
    """Merge partials into one row per visit.

    kind is 'visit' when any IO or OO row exists, else the check type;
    minutes counts minute boundaries from check-in to check-out.
    """
    m = merge_visit_partials(partials.drop("day"))
    return m.select("visit_id", "branch_id", "slsper_id", F.col("first_cust.c").alias("cust_id"),
                    F.when(F.col("is_visit"), F.lit("visit")).otherwise(F.col("first_type")).alias("kind"),
                    "check_in", "check_out", minute_boundaries("check_in", "check_out").alias("minutes"))


# ------------------------------------------------------------ hourly counts


def gps_failed(lat: Column, lng: Column) -> Column:
    """GPS fix missing: either coordinate NULL, or both exactly 0."""
    return lat.isNull() | lng.isNull() | ((lat == 0) & (lng == 0))


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Per branch, check type, event hour and rep: distinct rows and GPS failures.

    Keeping the rep in the partial key makes the distinct rep count exact
    after merging, without storing sets.
    """
    gps_missing = gps_failed(F.col("lat"), F.col("lng"))
    return (rows.groupBy("branch_id", "check_type", trunc_ntz("hour", "update_time").alias("hour"), "slsper_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count(F.when(gps_missing, 1)).alias("gps_missing"))
                .withColumn("day", F.to_date("hour")))


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Merge partials into one row per branch, check type and hour."""
    return (partials.groupBy("branch_id", "check_type", "hour")
                   .agg(F.sum("events").cast("long").alias("events"),
                        F.count("slsper_id").cast("long").alias("reps"),
                        F.sum("gps_missing").cast("long").alias("gps_missing")))


# ------------------------------------------------------------------ runner

KINDS = {"visits": visit_partials, "hourly": hourly_partials}


def apply_batch(spark: SparkSession, target: str, batch: DataFrame, partials, batch_name: str) -> None:
    """Store the batch's rows and bring the days they fall on up to date; applying it again changes nothing."""
    rows = f"{target}/rows"
    overwrite = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
    (batch.distinct().withColumn("day", F.to_date("update_time")).withColumn("batch", F.lit(batch_name))
          .hint("rebalance", "day").write.options(**overwrite).mode("overwrite").partitionBy("batch", "day").parquet(rows))
    stored = spark.read.parquet(rows)
    # A short list of dates, read from the names of the batch's partitions.
    days = [r["day"] for r in stored.filter(F.col("batch") == batch_name).select("day").distinct().collect()]
    if days:
        touched = stored.filter(F.col("day").isin(days)).drop("batch", "day").distinct()
        (partials(touched).hint("rebalance", "day")
            .write.options(**overwrite).mode("overwrite").partitionBy("day").parquet(f"{target}/days"))


def start(spark: SparkSession, landing: str, target: str, checkpoint: str, kind: str,
          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a stream from ``landing`` that keeps ``kind`` ('visits' or 'hourly') in ``target`` up to date.

    A restart with the same ``checkpoint`` resumes where the last run
    stopped. With a new one everything is read again, which changes nothing:
    stored batches are named by the checkpoint they belong to, and repeated
    rows count once. With ``available_now`` the query processes what has
    landed and stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(batch.sparkSession, target, batch, KINDS[kind], f"{query}-{batch_id}")

    writer = (read_landing(spark, landing, files_per_trigger).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_partials(spark: SparkSession, target: str) -> DataFrame:
    """The result table: one partial per key and day."""
    return spark.read.parquet(f"{target}/days")


def run_visits(spark: SparkSession, landing: str, target: str, checkpoint: str, **options) -> DataFrame:
    """Process all landed check-ins into the visit table and return one row per visit."""
    start(spark, landing, target, checkpoint, "visits", **options).awaitTermination()
    return merge_visits(read_partials(spark, target))


def run_hourly(spark: SparkSession, landing: str, target: str, checkpoint: str, **options) -> DataFrame:
    """Process all landed check-ins into the hourly table and return the counts."""
    start(spark, landing, target, checkpoint, "hourly", **options).awaitTermination()
    return merge_hourly(read_partials(spark, target))
