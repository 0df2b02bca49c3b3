"""Grid-based detection of shared gathering sites and migration route hubs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.graphs import connected_components, page_rank
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.fixes import POSITION_COLUMNS, filter_plausible_fixes, track_window
from trackflow.session import materialize, materialize_table
from trackflow.sources.dataset import load

# Cell IDs are row * _ROW_STRIDE + column, so they sort in row-major order.
_ROW_STRIDE = 2**32


def _encode_cell_id(size_deg: float) -> Column:
    row, column = geo.grid_cell(POSITION_COLUMNS, size_deg)
    return row * _ROW_STRIDE + column


def _decode_cell_id(cell_id: Column, prefix: str) -> list[Column]:
    row = F.floor(cell_id / _ROW_STRIDE + 0.5)
    column = cell_id - row * _ROW_STRIDE
    return [
        row.cast("int").alias(f"{prefix}_row"),
        column.cast("int").alias(f"{prefix}_col"),
    ]


def find_sites(
    fixes: DataFrame,
    cell_deg: float = 0.25,
    min_animals: int = 3,
    min_fraction: float = 0.005,
) -> DataFrame:
    """Cluster dense cells that share an edge or corner into sites, keyed by their lowest cell ID.

    A cell is dense if it was visited by at least ``min_animals`` animals and by at least
    ``min_fraction`` of all animals.
    """
    visits = materialize_table(
        filter_plausible_fixes(fixes)
        .groupBy(_encode_cell_id(cell_deg).alias("node"), *ANIMAL_KEY)
        .count()
    )
    total_animals = max(1, visits.select(*ANIMAL_KEY).distinct().count())
    is_dense = (F.col("count") >= min_animals) & (
        F.col("count") / total_animals >= min_fraction
    )
    dense_cells = materialize(
        visits.groupBy("node").count().filter(is_dense).select("node")
    )

    # Edges are undirected, so half the neighbours suffice. Self-loops keep isolated cells as sites.
    offsets = [0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]
    neighbour = F.explode(
        F.array(*[F.col("node") + offset for offset in offsets])
    ).alias("target")
    candidate_edges = dense_cells.select(F.col("node").alias("source"), neighbour)
    sites = connected_components(
        candidate_edges.join(dense_cells.toDF("target"), "target")
    )
    return (
        visits.join(prepare_lookup(sites), "node")
        .groupBy("component")
        .agg(
            *_decode_cell_id(F.min("node"), "site"),
            F.count_distinct("node").alias("cell_count"),
            F.sum("count").alias("fix_count"),
            F.count_distinct(*ANIMAL_KEY).alias("animal_count"),
            F.count_distinct("species").alias("species_count"),
        )
        .drop("component")
    )


def rank_cells(
    fixes: DataFrame, cell_deg: float = 1.0, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each occupied cell in its species' cell transition graph.

    Each edge is weighted by the number of distinct animals that made the transition.
    """
    gridded_fixes = filter_plausible_fixes(fixes).withColumns(
        {"graph": F.col("species"), "node": _encode_cell_id(cell_deg)}
    )
    # Every visited cell appears as a target at least once; a track's first cell has a null source.
    cell_entries = materialize(
        track_window(gridded_fixes)
        .with_neighbours(gridded_fixes, ["node"])
        .filter(~F.col("node").eqNullSafe(F.col("prev_node")))
        .groupBy(
            "graph", F.col("prev_node").alias("source"), F.col("node").alias("target")
        )
        .agg(F.count_distinct("individual_id").alias("weight"))
    )
    edges = cell_entries.filter(F.col("source").isNotNull())
    in_weight = F.when(F.col("source").isNotNull(), F.col("weight")).otherwise(0)
    cells = (
        cell_entries.select("graph", "target", in_weight, F.lit(0))
        .union(edges.select("graph", "source", F.lit(0), "weight"))
        .toDF("graph", "node", "arriving", "leaving")
        .groupBy("graph", "node")
        .agg(F.sum("arriving").alias("in_weight"), F.sum("leaving").alias("out_weight"))
    )
    return cells.join(page_rank(cells, edges, damping), ["graph", "node"]).select(
        F.col("graph").alias("species"),
        *_decode_cell_id(F.col("node"), "cell"),
        "in_weight",
        "out_weight",
        F.col("score").alias("hub_score"),
    )


def gathering_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wintering, breeding and resting sites shared by many animals."""
    return find_sites(load(spark, data_dir, "silver_fixes"))


def flyway_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each one-degree cell by its centrality in each species' migration network."""
    return rank_cells(load(spark, data_dir, "silver_fixes"))
