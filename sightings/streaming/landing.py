"""Land each response once from the stream of its deliveries.

Copies of a response come in as long as delays last. The waiting time is measured before the stream first
starts and kept with its output: it covers nearly all delays. Within it, Spark's state store counts the
copies of a response; once the watermark says that it is over, the response is forgotten. So the state holds
as many responses as arrive in that time, however long the stream runs. Later deliveries are set apart.

The stream has to bring deliveries in the order in which they landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightings import schemas
from sightings.operators.deliveries import HOUR_US, clock_lead_us, delivery_lateness, waiting_hours
from sightings.sources.buckets import BucketedTable
from sightings.sources.tables import RunLog, read_table, table_exists
from sightings.streaming.merges import BEFORE_STREAM
from sightings.streaming.sources import file_stream

LANDED = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("request_key", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("n_copies", T.LongType(), False),
    ]
)


@dataclass
class Waiting:
    """How long copies of a response are waited for, and by how much the clocks may disagree."""

    hours: int
    lead_us: int


def measured_waiting(deliveries: DataFrame, responses: DataFrame, out_dir: str) -> Waiting:
    """The waiting time kept in `out_dir`, measured first if there is none yet."""
    spark, path = deliveries.sparkSession, f"{out_dir}/waiting"
    if not table_exists(spark, path):
        lateness = delivery_lateness(deliveries, responses)
        row = (waiting_hours(lateness), clock_lead_us(lateness))
        spark.createDataFrame([row], "hours int, lead_us long").coalesce(1).write.parquet(path)
    return Waiting(*spark.read.parquet(path).select("hours", "lead_us").first())


def stream_response_landing(
    spark: SparkSession, deliveries_path: str, responses: DataFrame, out_dir: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land the responses whose deliveries are on time: seq, run_id, kind, request_key, landed_at (the earliest)
    and n_copies (further deliveries on time).

    A delivery is on time if it comes within the waiting time after the fetch. `landed_responses` reads the bodies
    and `set_apart` the other deliveries: late, without a time, or of an unknown response. Started again with the
    same `out_dir`, this takes up new files only.
    """
    waiting = measured_waiting(read_table(spark, deliveries_path, schemas.DELIVERIES), responses, out_dir)
    fetched = responses.select("seq", "run_id", "kind", "request_key", "observed_at").dropDuplicates(["seq"])
    delay = F.unix_micros("landed_at") - F.unix_micros("observed_at")
    on_time = F.coalesce(delay <= waiting.hours * HOUR_US, F.lit(False))

    def arrivals() -> DataFrame:
        return file_stream(spark, deliveries_path, schemas.DELIVERIES, max_files_per_trigger).join(fetched, "seq", "left")

    table = BucketedTable(spark, f"{out_dir}/landed", LANDED, "seq")
    table.create(spark.createDataFrame([], LANDED), version=BEFORE_STREAM)
    log = RunLog(spark, f"{out_dir}/bodies")

    def land(batch: DataFrame, epoch: int) -> None:
        if table.newest() >= epoch:
            return
        batch = batch.select(LANDED.fieldNames()).persist()
        try:
            fresh = batch.select("seq").join(table.read().select("seq"), "seq", "left_anti")
            bodies = responses.join(fresh, "seq", "left_semi").dropDuplicates(["seq"])
            bodies.write.mode("overwrite").parquet(log.table_path(epoch, "responses"))
            log.commit(epoch, ["responses"])
            table.merge(epoch, batch, lambda old, new: old.join(new, "seq", "left_anti").unionByName(new))
            table.drop_replaced()
        finally:
            batch.unpersist()

    # An arrival on time comes before any response that was fetched later than this allows for.
    allowed = f"{waiting.hours * HOUR_US + waiting.lead_us} microseconds"
    counted = (
        arrivals()
        .where(on_time)
        .withWatermark("observed_at", allowed)
        .groupBy("seq", "run_id", "kind", "request_key", "observed_at")
        .agg(F.min("landed_at").alias("landed_at"), (F.count("*") - 1).alias("n_copies"))
    )
    landing = counted.writeStream.outputMode("update").foreachBatch(land)
    others = arrivals().where(~on_time).select("delivery_id", "seq", "landed_at", delay.alias("delay_us")).writeStream
    for name, writer in (("landing", landing), ("others", others.format("parquet").option("path", f"{out_dir}/set_apart"))):
        writer.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()
    return table.read()


def landed_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed responses with their bodies, each once."""
    log = RunLog(spark, f"{out_dir}/bodies")
    found = spark.createDataFrame([], schemas.RESPONSES)
    for epoch in log.completed():
        found = found.unionByName(log.read(epoch, "responses", schemas.RESPONSES))
    return found


def set_apart(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries that came late, without a time or for an unknown response, each once."""
    return spark.read.schema("delivery_id long, seq long, landed_at timestamp, delay_us long").parquet(f"{out_dir}/set_apart")


# Reference SQL (DuckDB).
STREAMING_RESPONSE_LANDING_SQL = """
WITH r AS (SELECT DISTINCT seq, run_id, kind, request_key, observed_at FROM responses),
late AS (SELECT d.*, r.run_id, r.kind, r.request_key, epoch_us(d.landed_at) - epoch_us(r.observed_at) AS delay_us
         FROM deliveries d LEFT JOIN r USING (seq)),
hours AS (SELECT greatest(0, ceil(delay_us / 3600000000)) AS h, count(*) AS n FROM late WHERE delay_us IS NOT NULL GROUP BY 1),
waiting AS (SELECT min(h) AS h FROM (SELECT h, sum(n) OVER (ORDER BY h) AS so_far, sum(n) OVER () AS n FROM hours) WHERE so_far >= 0.99 * n)
SELECT seq, run_id, kind, request_key, min(landed_at) AS landed_at, count(*) - 1 AS n_copies
FROM late, waiting WHERE delay_us <= h * 3600000000 GROUP BY ALL
"""
