"""Shared transformations of the cleaned fixes, used by most analyses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import SizeProfile, repartition_by_keys
from trackflow.operators.quantiles import exact_medians
from trackflow.operators.windows import SlicedWindow

POSITION_COLUMNS = ("location_lat", "location_long")
PREVIOUS_POSITION_COLUMNS = ("prev_location_lat", "prev_location_long")
NEXT_POSITION_COLUMNS = ("next_location_lat", "next_location_long")

# Medians to compute, as mappings from output column to source column.
LATITUDE = {"lat": "location_lat"}
LATITUDE_AND_LONGITUDE = {"lat": "location_lat", "lon": "location_long"}


def filter_named_fixes(fixes: DataFrame) -> DataFrame:
    """Drop fixes with a null ``individual_id``, which come from tags not attached to an animal."""
    return fixes.filter(F.col("individual_id").isNotNull())


def filter_plausible_fixes(fixes: DataFrame) -> DataFrame:
    """Keep fixes with an ``individual_id`` and in-range coordinates other than (0, 0)."""
    return filter_named_fixes(fixes).filter(geo.is_valid_position(POSITION_COLUMNS))


def track_window(fixes: DataFrame, keys: Sequence[str] = ANIMAL_KEY) -> SlicedWindow:
    """Return a window partitioned by ``keys`` (the animal by default) and ordered by fix time."""
    return SlicedWindow.fit(
        fixes, keys, "fix_time", rough_order=F.unix_millis("fix_time")
    )


def with_previous_fix(fixes: DataFrame) -> DataFrame:
    """Add the time and position of the animal's previous fix, or nulls for its first fix."""
    return track_window(fixes).with_neighbours(fixes, ["fix_time", *POSITION_COLUMNS])


def compute_daily_positions(
    fixes: DataFrame, median_columns: Mapping[str, str], by_animal: bool = False
) -> DataFrame:
    """Compute each animal's median position for every UTC ``date`` with fixes.

    The result has one row per animal and day at any sampling rate, so regular windows are safe.
    Set ``by_animal`` to repartition by animal for such windows, keeping task sizes bounded.
    """
    dated_fixes = filter_named_fixes(fixes).withColumn("date", utc.date("fix_time"))
    profile = SizeProfile.of(dated_fixes.select(*ANIMAL_KEY, "date"))
    positions = exact_medians(
        dated_fixes, [*ANIMAL_KEY, "date"], median_columns, profile=profile
    )
    return (
        repartition_by_keys(positions, ANIMAL_KEY, profile.tasks)
        if by_animal
        else positions
    )
