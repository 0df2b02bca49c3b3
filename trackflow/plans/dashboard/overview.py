"""Dataset overview: summary metrics, a sampled extract and a density grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.sampling import sample_per_group
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.session import new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable

# Maximum fixes per species for the map and its preview, respectively.
MAX_MAP_POINTS = 200_000
MAX_PREVIEW_ROWS = 500
# Cell sizes in degrees for zoom levels 1, 2 and 3.
ZOOM_CELL_SIZES = (4.0, 1.0, 0.25)
# 2^14 registers give a standard error below 1%.
_SKETCH_LOG2_SIZE = 14


def summarize(fixes: DataFrame) -> DataFrame:
    """Return a single row of exact totals.

    An ID that appears in two species counts as one individual but two animals.
    """
    track_stats = fixes.groupBy(*ANIMAL_KEY).agg(
        F.count("*").alias("fixes"),
        F.min("fix_time").alias("first"),
        F.max("fix_time").alias("last"),
    )
    total_fixes = F.zeroifnull(F.sum("fixes"))
    return track_stats.agg(
        total_fixes.alias("total_fixes"),
        F.format_number(total_fixes, 0).alias("total_fixes_label"),
        F.count_distinct("individual_id").alias("individual_count"),
        F.count("individual_id").alias("animal_count"),
        F.count_distinct("species").alias("species_count"),
        utc.month_label(F.min("first")).alias("first_month"),
        utc.month_label(F.max("last")).alias("last_month"),
    )


def map_extract(
    fixes: DataFrame, caps: Sequence[int] = (MAX_MAP_POINTS,), seed: int = 42
) -> DataFrame:
    """Select the map columns and take a deterministic uniform sample per species for each cap."""
    points = fixes.select("individual_id", "fix_time", *POSITION_COLUMNS, "species")
    return sample_per_group(points, "species", FIX_KEY, caps, seed)


def count_by_cell(
    fixes: DataFrame, cell_sizes: Sequence[float] = ZOOM_CELL_SIZES
) -> DataFrame:
    """Count fixes and distinct animals per species, zoom level, quarter (0 for all) and cell."""
    cell_row, cell_col = geo.grid_cell(POSITION_COLUMNS, F.col("size"))
    cell_keys = ["species", "zoom_level", "cell_row", "cell_col"]
    quarter = F.quarter(utc.date("fix_time"))
    quarters = range(5)
    # Keep quarters as columns and unpivot at the end, so only zoom levels multiply the row count.
    counts_per_animal = (
        fixes.filter(geo.is_in_coordinate_range(POSITION_COLUMNS))
        .select("*", F.posexplode(F.lit(list(cell_sizes))).alias("level", "size"))
        .withColumns(
            {
                "zoom_level": F.col("level") + 1,
                "cell_row": cell_row,
                "cell_col": cell_col,
            }
        )
        .groupBy(*cell_keys, "individual_id")
        .agg(
            *[
                F.count_if((quarter == q) | F.lit(q == 0)).alias(f"q{q}")
                for q in quarters
            ]
        )
    )
    quarter_totals = [
        F.struct(
            F.lit(q).alias("quarter_no"),
            F.sum(f"q{q}").alias("fix_count"),
            F.count(F.when(F.col(f"q{q}") > 0, F.col("individual_id"))).alias(
                "animal_count"
            ),
        )
        for q in quarters
    ]
    return (
        counts_per_animal.groupBy(*cell_keys)
        .agg(F.array(*quarter_totals).alias("totals"))
        .select(*cell_keys, F.inline("totals"))
        .filter(F.col("fix_count") > 0)
        .select(
            *cell_keys[:2], "quarter_no", *cell_keys[2:], "fix_count", "animal_count"
        )
    )


def build_monthly_sketches(fixes: DataFrame) -> DataFrame:
    """Compute the fix count and a HyperLogLog sketch of distinct animals per species and month."""
    animal_hash = F.when(
        F.col("individual_id").isNotNull(), F.xxhash64(*ANIMAL_KEY)
    ).alias("animal")
    return (
        fixes.groupBy(
            "species", utc.month_start("fix_time").alias("month_start"), animal_hash
        )
        .count()
        .groupBy("species", "month_start")
        .agg(
            F.sum("count").alias("fix_count"),
            F.hll_sketch_agg("animal", _SKETCH_LOG2_SIZE).alias("animals"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly, yearly and overall distinct animal estimates per species.

    Rows with a null species hold the totals across all species.
    """
    period_labels = [
        F.date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    ]
    return (
        sketches.withColumn(
            "period_label", F.explode(F.array(*period_labels, F.lit("all")))
        )
        .groupingSets(
            [["species", "period_label"], ["period_label"]], "species", "period_label"
        )
        .agg(
            F.sum("fix_count").alias("fix_count"),
            F.hll_sketch_estimate(F.hll_union_agg("animals")).alias("animal_estimate"),
        )
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fix, individual and species counts and the range of months covered."""
    return summarize(load(spark, data_dir, "silver_fixes"))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled points for the map and its preview."""
    return map_extract(
        load(spark, data_dir, "silver_fixes"), caps=(MAX_MAP_POINTS, MAX_PREVIEW_ROWS)
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all fixes into grid cells at three zoom levels, so the map needs no sampling."""
    return count_by_cell(load(spark, data_dir, "silver_fixes"))


def approx_active_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of animals tracked in each period from stored monthly sketches."""
    sketch_table = VersionedTable(spark, new_scratch_path(spark, "animal-sketches"))
    sketch_table.overwrite(
        build_monthly_sketches(load(spark, data_dir, "silver_fixes"))
    )
    return merge_sketches(sketch_table.read())
