"""How late landed responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightings.operators.ordering import numbered


def delivery_lateness(deliveries: DataFrame, responses: DataFrame) -> DataFrame:
    """Every arrival with its delay: delivery_id, seq, run_id, kind, arrival_no, delay_us.

    `arrival_no` counts the arrivals of a response from 1, by landed_at (NULL last), then delivery_id. `delay_us`
    is the time from the fetch to the arrival in microseconds, negative where the two clocks disagree. Arrivals
    of an unknown response keep their row, with run_id, kind and delay_us NULL.
    """
    placed = numbered(deliveries.withColumn("_unstamped", F.col("landed_at").isNull()), "seq", ["_unstamped", "landed_at", "delivery_id"])
    fetched = responses.select("seq", "run_id", "kind", "observed_at").dropDuplicates(["seq"])
    return placed.join(fetched, "seq", "left").select(
        "delivery_id",
        "seq",
        "run_id",
        "kind",
        (F.col("pos") + 1).alias("arrival_no"),
        (F.unix_micros("landed_at") - F.unix_micros("observed_at")).alias("delay_us"),
    )


HOUR_US = 3_600_000_000


def waiting_hours(lateness: DataFrame, share: float = 0.99) -> int:
    """The fewest whole hours that at least `share` of all known delays don't exceed; 0 without any."""
    hours = F.greatest(F.ceil(F.col("delay_us") / F.lit(HOUR_US)), F.lit(0)).alias("hours")
    counts = lateness.where(F.col("delay_us").isNotNull()).groupBy(hours).agg(F.count("*").alias("n"))
    # One row per hour of delay that occurs.
    so_far = F.sum("n").over(Window.orderBy("hours"))
    enough = counts.withColumn("enough", so_far >= share * F.sum("n").over(Window.partitionBy())).where("enough")
    return enough.agg(F.min("hours").alias("hours")).first().hours or 0


def clock_lead_us(lateness: DataFrame) -> int:
    """By how much the clock of fetches runs ahead of that of arrivals at most, in microseconds."""
    return max(0, -(lateness.agg(F.min("delay_us").alias("least")).first().least or 0))


# Reference SQL (DuckDB).
DELIVERY_LATENESS_SQL = """
SELECT d.delivery_id, d.seq, r.run_id, r.kind,
       row_number() OVER (PARTITION BY d.seq ORDER BY d.landed_at NULLS LAST, d.delivery_id) AS arrival_no,
       epoch_us(d.landed_at) - epoch_us(r.observed_at) AS delay_us
FROM deliveries d LEFT JOIN (SELECT DISTINCT seq, run_id, kind, observed_at FROM responses) r ON r.seq = d.seq
"""
