"""Streaming jobs for the live map: last known animal positions and corridor deviation alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.groups import first_per_key
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.corridor.offsets import CORRIDOR_HALF_WIDTH
from trackflow.plans.corridor.scores import DEFAULT_SCORING_CONFIG
from trackflow.plans.corridor.template import (
    CORRIDOR_DAY_KEYS,
    build_corridor,
    with_day_of_year,
)
from trackflow.plans.fixes import LATITUDE, POSITION_COLUMNS
from trackflow.plans.silver.merge import get_valid_deliveries
from trackflow.session import materialize, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable
from trackflow.streaming.job import StreamingJob, replay_feed


class LiveLastPositions(StreamingJob):
    """Upsert each animal's latest fix, applying corrections to it and ignoring older fixes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.positions = VersionedTable(
            spark, f"{root}/positions", partition_by=["species"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        output_columns = (
            *FIX_KEY,
            *POSITION_COLUMNS,
            "ground_speed",
            "delivery_id",
            "received_at",
        )
        return get_valid_deliveries(stream_df).select(*output_columns)

    def store(self, batch_df: DataFrame, token: str) -> None:
        self.positions.merge(
            batch_df, ANIMAL_KEY, precedence=["fix_time", "delivery_id"], token=token
        )

    def read(self) -> DataFrame:
        return self.positions.read()


class LiveCorridorAlerts(StreamingJob):
    """Emit one alert per delivery that lies more than ``half_width`` outside the corridor.

    To allow for early or late migration, each fix is compared with the corridor's latitude range
    over all days less than ``window`` days away. Deliveries are deduplicated against the stored
    alerts, so the job needs no other state.
    """

    def __init__(
        self,
        corridor_df: DataFrame,
        root: str,
        window: int = DEFAULT_SCORING_CONFIG.window,
        half_width: float = CORRIDOR_HALF_WIDTH,
    ) -> None:
        spark = corridor_df.sparkSession
        super().__init__(spark, root)
        self.alerts = VersionedTable(spark, f"{root}/alerts")
        self.half_width = half_width
        day = F.col("day_of_year")
        window_days = F.sequence(day - window + 1, day + window - 1)
        self.ranges = prepare_lookup(
            corridor_df.withColumn("day_of_year", F.explode(window_days))
            .filter(day.between(1, utc.MAX_DAYS_OF_YEAR))
            .groupBy(*CORRIDOR_DAY_KEYS)
            .agg(
                F.min("lat").alias("corridor_low"), F.max("lat").alias("corridor_high")
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lat = F.col("location_lat")
        deviation = F.greatest(
            F.col("corridor_low") - lat, lat - F.col("corridor_high")
        )
        return (
            with_day_of_year(get_valid_deliveries(stream_df))
            .join(self.ranges, CORRIDOR_DAY_KEYS)
            .filter(deviation > self.half_width)
            .select(
                "delivery_id", *FIX_KEY, "location_lat", "corridor_low", "corridor_high"
            )
        )

    def store(self, batch_df: DataFrame, token: str) -> None:
        alerts_df = materialize(
            first_per_key(batch_df, ["delivery_id"], batch_df.columns)
        )
        if self.alerts.exists():
            # IDs increase over time, so a range filter lets Parquet skip nearly all of the history.
            min_id, max_id = alerts_df.agg(
                F.min("delivery_id"), F.max("delivery_id")
            ).first()
            if min_id is None:
                return
            existing_df = self.alerts.read().filter(
                F.col("delivery_id").between(min_id, max_id)
            )
            alerts_df = alerts_df.join(existing_df, "delivery_id", "left_anti")
        self.alerts.append(alerts_df, token)

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return each animal's last known position."""
    job = LiveLastPositions(spark, new_scratch_path(spark, "live-positions"))
    return job.catch_up(replay_feed(spark, data_dir))


def stream_corridor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return alerts against the corridor built from stored fixes."""
    corridor_df = build_corridor(load(spark, data_dir, "silver_fixes"), LATITUDE)
    job = LiveCorridorAlerts(corridor_df, new_scratch_path(spark, "live-alerts"))
    return job.catch_up(replay_feed(spark, data_dir))
