"""Volume and distribution reports, including approximate aggregates with stated bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.functions.text import norm_text
from sightings.functions.time import utc_date
from sightings.operators.quality import members_per_group


def response_volume_by_day(responses: DataFrame) -> DataFrame:
    """Per (UTC day, kind, status): n distinct seqs and body_bytes, the UTF-8 bytes of bodies.

    Copies are dropped on the narrow projection (no bodies are shuffled).
    """
    narrow = responses.select(
        "seq",
        utc_date("observed_at").alias("day"),
        "kind",
        "status",
        F.octet_length("body").cast("long").alias("bytes"),
    ).dropDuplicates(["seq"])
    return narrow.groupBy("day", "kind", "status").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("body_bytes")
    )


def approx_distinct_addresses(members: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct normalised addresses per non-NULL group id.

    A mergeable HLL sketch per group (partial aggregation, fixed size per group). With lg_k=14
    the sketch counts exactly while it holds few values (well above 100) and has about 0.8%
    relative error beyond that.
    """
    return (
        members.where(F.col("subdivision_id").isNotNull())
        .groupBy("subdivision_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(norm_text("address"), lg_k)).alias("n_distinct"))
    )


def group_size_quantiles(members: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of members per group; rank error at most 1/accuracy of the count."""
    sizes = members_per_group(members).where(F.col("subdivision_id").isNotNull())
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    est = sizes.agg(F.percentile_approx("n_members", qarr, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "size")).select(
        qarr[F.col("i")].alias("q"), F.col("size").cast("long").alias("size")
    )


def frequent_addresses(members: DataFrame, total_rows: int, share: float = 0.001) -> DataFrame:
    """Addresses held by at least `share` of the table's `total_rows` rows, with their counts.

    Counts come from a partial aggregation (one combined row per value and partition before
    the shuffle), so they are exact; the threshold is applied to exact counts.
    """
    threshold = share * total_rows
    return (
        members.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(threshold))
    )


def response_size_summaries(responses: DataFrame, k: int = 2000) -> DataFrame:
    """A quantile sketch of body sizes in bytes per run and kind: run_id, kind, n, sketch.

    A sketch has a few thousand numbers at most, whatever it sums up. With `k` = 2000, ranks are off by some 0.15 %.
    """
    sizes = responses.select("seq", "run_id", "kind", F.octet_length("body").cast("long").alias("size")).dropDuplicates(["seq"])
    return sizes.groupBy("run_id", "kind").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("size", F.lit(k)).alias("sketch"))


def size_quantiles(summaries: DataFrame, percents: Sequence[int] = (1, 50, 99)) -> DataFrame:
    """Body sizes at `percents` for every span of runs, from the summaries alone: first_run, last_run, kind, pct, n,
    size. A kind that a span lacks gives no rows."""
    runs = F.array(*[F.lit(r.run_id).cast("long") for r in summaries.select("run_id").distinct().collect()])
    from_run = summaries.withColumn("first_run", F.explode(F.filter(runs, lambda r: r <= F.col("run_id"))))
    spans = from_run.withColumn("last_run", F.explode(F.filter(runs, lambda r: r >= F.col("run_id"))))
    merged = spans.groupBy("first_run", "last_run", "kind").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    at = [F.struct(F.lit(p).alias("pct"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias("size")) for p in percents]
    return merged.select("first_run", "last_run", "kind", "n", F.inline(F.array(*at))).select(
        "first_run", "last_run", "kind", "pct", "n", "size"
    )


# Reference SQL (DuckDB) for the daily response volume.
RESPONSE_VOLUME_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, kind, status, count(*) AS n,
       coalesce(sum(strlen(body)), 0) AS body_bytes
FROM (SELECT DISTINCT * FROM responses) GROUP BY 1, 2, 3
"""
