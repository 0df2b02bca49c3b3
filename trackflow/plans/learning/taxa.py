"""Classify the animals in a mixed dataset by taxon, using their monthly positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import first_per_key
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.quantiles import exact_medians
from trackflow.plans.fixes import (
    POSITION_COLUMNS,
    filter_named_fixes,
    filter_plausible_fixes,
)
from trackflow.session import materialize
from trackflow.sources.dataset import load

# Scale of the robust loss. Larger distances are downweighted so one outlier month cannot dominate.
_TOLERANCE_KM = 200


def split_train_test(fixes: DataFrame, min_fixes: int = 10) -> DataFrame:
    """Return each animal's known taxon and split, holding out about 25% of labelled animals."""
    split = (
        F.when(F.min("taxon").isNull(), "unlabelled")
        .when(F.dayofmonth(utc.date(F.min("fix_time"))) % 4 == 0, "test")
        .otherwise("train")
    )
    return (
        filter_named_fixes(fixes)
        .groupBy(*ANIMAL_KEY)
        .agg(
            split.alias("split_name"),
            F.min("taxon").alias("known_taxon"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= min_fixes)
        .drop("n")
    )


def classify_taxa(fixes: DataFrame) -> DataFrame:
    """Assign each animal the taxon whose monthly median positions are nearest to its own.

    Falls back to the species' most frequent taxon if the animal shares no month with training data.
    """
    animals = materialize(split_train_test(fixes))
    train_labels = animals.filter(F.col("split_name") == "train")
    train_labels = train_labels.select(*ANIMAL_KEY, F.col("known_taxon").alias("taxon"))

    # Round to whole kilometres so that sums are exact and predictions do not depend on row order.
    axes = dict(zip("xyz", map(F.rint, geo.cartesian_km(POSITION_COLUMNS))))
    monthly_positions = materialize(
        filter_plausible_fixes(fixes)
        .groupBy(*ANIMAL_KEY, F.month(utc.date("fix_time")).alias("month"))
        .agg(*[F.avg(value).alias(axis) for axis, value in axes.items()])
    )
    centroids = exact_medians(
        monthly_positions.join(train_labels, list(ANIMAL_KEY)),
        ["species", "taxon", "month"],
        {f"centre_{axis}": axis for axis in axes},
    )

    squared_km = sum((F.col(axis) - F.col(f"centre_{axis}")) ** 2 for axis in axes)
    losses = (
        monthly_positions.join(prepare_lookup(centroids), ["species", "month"])
        .groupBy(*ANIMAL_KEY, "taxon")
        .agg(
            F.avg(F.log1p(squared_km / _TOLERANCE_KM**2)).cast("float").alias("misfit")
        )
    )
    nearest_taxa = first_per_key(losses, ANIMAL_KEY, ["misfit", "taxon"])
    fallback_taxa = train_labels.groupBy("species").agg(
        F.mode("taxon", True).alias("commonest")
    )
    return (
        animals.join(prepare_lookup(fallback_taxa), "species")
        .join(nearest_taxa, list(ANIMAL_KEY), "left")
        .select(
            *animals.columns, F.coalesce("taxon", "commonest").alias("predicted_taxon")
        )
    )


def taxon_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each animal's taxon so that unlabelled animals can be matched to a corridor."""
    return classify_taxa(load(spark, data_dir, "silver_fixes"))
