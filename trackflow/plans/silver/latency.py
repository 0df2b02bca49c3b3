"""Feed latency metrics, which indicate how long weekly results remain provisional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import FIX_KEY
from trackflow.operators.quantiles import Quantile, exact_quantiles
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.plans.silver.merge import get_valid_deliveries
from trackflow.session import materialize_table
from trackflow.sources.dataset import load

_HOURS_PER_WEEK = 168


def measure_latency(feed: DataFrame) -> DataFrame:
    """Summarise hours from fix time to first valid delivery, and count corrected fixes, per species."""
    lat_differs, lon_differs = (F.min(axis) != F.max(axis) for axis in POSITION_COLUMNS)
    fixes = materialize_table(
        get_valid_deliveries(feed)
        .groupBy(*FIX_KEY)
        .agg(
            utc.hours_between("fix_time", F.min("received_at")).alias("hours"),
            (lat_differs | lon_differs).alias("is_corrected"),
        )
        .select("species", "hours", "is_corrected")
    )
    quantiles = {
        f"hours_p{percentile}": Quantile("hours", percentile / 100)
        for percentile in (50, 90, 99)
    }
    counts = fixes.groupBy("species").agg(
        F.max("hours").alias("hours_max"),
        F.count_if(F.col("hours") > _HOURS_PER_WEEK).alias("over_a_week_late"),
        F.count_if("is_corrected").alias("corrected"),
    )
    latency_quantiles = exact_quantiles(fixes, ["species"], quantiles, "fix_count")
    return latency_quantiles.select("species", "fix_count", *quantiles).join(
        counts, "species"
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and the number of corrected fixes for each species."""
    return measure_latency(load(spark, data_dir, "fix_feed"))
