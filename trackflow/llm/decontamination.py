"""Benchmark items inside documents, by SimHash over item-sized windows. Built-in functions only.

The features of a fingerprint are the benchmark's own shingles, weighted by inverse item frequency.
As in any fixed vocabulary, other shingles cast no vote. A document therefore shrinks to the
positions of its known shingles while it is scanned, and no text is shuffled. Unknown shingles do
count, with the greatest weight, in the exact similarity that decides.
"""

import math
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.tasks import text_or_empty
from trackflow.operators.joins import broadcast_if_small
from trackflow.session import materialize_with_count

FINGERPRINT_BITS = 64
# The Bloom filter in front of the vocabulary has at most this many 64-bit words.
_FILTER_WORDS = 1 << 20
# Weights are whole numbers, so that sums are exact in any order.
_WEIGHT_SCALE = 100
# A document's row is known by its id together with a hash of that id and its text.
_DOC_COLUMNS = ["doc_id", "doc_key"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 15,
    blocks: int = 8,
) -> DataFrame:
    """For each document and leaked item, the best window of as many words as the item has.

    Returns ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``distance`` in bits and the
    weighted Jaccard ``similarity`` of the two bags of shingles. Every window within ``radius`` bits
    of an item is verified: one of the ``blocks`` then differs in at most ``radius // blocks`` bits.
    The default radius is over three standard deviations beyond the mean distance at similarity 0.8.

    Words are runs of letters and digits, in lower case. Whole texts are searched at every offset; a
    document shorter than an item is one window. Null and empty texts, and documents and items with
    fewer words than a shingle, match nothing. Of equally similar windows the first is reported.
    Repeated rows count once, null ids are reported as null and other columns are ignored. If
    either table is empty, so is the result.
    """
    return _match_benchmark_items(
        docs, benchmark, shingle_words, min_similarity, radius, blocks
    ).drop("doc_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 15,
    blocks: int = 8,
) -> DataFrame:
    """The rows, with all their columns, in which ``find_leaks`` finds nothing."""
    leaks = _match_benchmark_items(
        docs, benchmark, shingle_words, min_similarity, radius, blocks
    )
    keys = broadcast_if_small(
        *materialize_with_count(leaks.select("doc_key").distinct())
    )
    rows = docs.select(_doc_key().alias("doc_key"), F.struct("*").alias("row"))
    return rows.join(keys, "doc_key", "left_anti").select("row.*")


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    least: float,
    radius: int,
    blocks: int,
) -> DataFrame:
    items = benchmark.select("item_id", _tokenize().alias("words"))
    items = items.withColumn("item", F.xxhash64("words"))
    texts = items.select("item", "words").filter(F.size("words") >= width).distinct()
    item_count = texts.count()
    top_weight = math.ceil(_WEIGHT_SCALE * math.log1p(item_count))
    features, feature_count = materialize_with_count(
        _item_features(texts, width, item_count)
    )
    vocabulary = features.select("shingle", "size", "weight").distinct()

    words = docs.select(
        "doc_id", _doc_key().alias("doc_key"), _tokenize().alias("words")
    )
    hits, _ = materialize_with_count(
        _prefilter_shingles(_explode_shingles(words, width), vocabulary)
        .join(broadcast_if_small(vocabulary, feature_count), "shingle")
        .distinct()
    )
    index = _build_block_index(features, item_count, radius, blocks)
    candidates, _ = materialize_with_count(
        _window_fingerprints(hits, top_weight, least)
        .select("*", _block_values("fingerprint", blocks))
        .join(index, ["size", "block", "value"])
        .withColumn(
            "distance",
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))),
        )
        .filter(F.col("distance") <= radius)
        .drop("block", "value", "fingerprint", "item_print")
        .distinct()
    )
    verified = _verify_candidates(
        candidates, hits, broadcast_if_small(features, feature_count), least
    )
    best = verified.groupBy(*_DOC_COLUMNS, "item", "size").agg(
        F.min(F.struct(-F.col("similarity"), "start", "distance", "similarity")).alias(
            "best"
        )
    )
    names = broadcast_if_small(
        items.select("item", "item_id").distinct(), benchmark.count()
    )
    return best.join(names, "item").select(
        *_DOC_COLUMNS,
        "item_id",
        F.col("best.start").alias("start_word"),
        (F.col("size") + width - 1).alias("n_words"),
        "best.distance",
        "best.similarity",
    )


def _doc_key() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _tokenize() -> Column:
    return F.filter(
        F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+"), lambda word: word != ""
    )


def _explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """In place of ``words``: a row per ``position`` with its ``shingle``, and their number."""
    count = F.size("words") - (width - 1)
    positions = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    shingle = F.xxhash64(
        *(F.col("words")[F.col("position") + step] for step in range(width))
    )
    exploded = rows.withColumn("position", F.explode(positions))
    return exploded.withColumns({"shingle": shingle, "shingles": count}).drop("words")


def _item_features(texts: DataFrame, width: int, item_count: int) -> DataFrame:
    """Each item's distinct shingles, with their ``weight`` and how many ``times`` they occur."""
    shingles = _explode_shingles(texts, width).withColumnRenamed("shingles", "size")
    bags = shingles.groupBy("item", "size", "shingle").agg(F.count("*").alias("times"))
    weight = F.ceil(_WEIGHT_SCALE * F.log1p(item_count / F.count("*")))
    return bags.join(bags.groupBy("shingle").agg(weight.alias("weight")), "shingle")


def _prefilter_shingles(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pass all known shingles and few others, by a filter of bounded size for any benchmark."""
    word = F.col("shingle").bitwiseAND(_FILTER_WORDS - 1)
    places = (
        f"shiftleft(1L, int(shiftright(shingle, {low}) & 63))" for low in (40, 46, 52)
    )
    bits = F.expr(" | ".join(places))
    words = vocabulary.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("set_bits"))
    present = (word == F.col("word")) & (bits.bitwiseAND(F.col("set_bits")) == bits)
    return shingles.join(F.broadcast(words), present, "left_semi")


def _fingerprint(over: str = "") -> Column:
    """The bits for which the shingles' votes, each of weight ``mass``, sum to more than zero."""
    tallies = (
        f"sum(mass * (2 * getbit(shingle, {bit}) - 1)) {over}"
        for bit in range(FINGERPRINT_BITS)
    )
    bits = ", ".join(
        f"shiftleft(bigint({tally} > 0), {bit})" for bit, tally in enumerate(tallies)
    )
    return F.expr(f"aggregate(array({bits}), 0L, (a, b) -> a | b)")


def _block_values(fingerprint: str, blocks: int) -> Column:
    """A row for each ``block`` of the fingerprint, with its ``value``."""
    edges = pairwise(FINGERPRINT_BITS * block // blocks for block in range(blocks + 1))
    values = (
        F.shiftright(fingerprint, a).bitwiseAND(2 ** (b - a) - 1) for a, b in edges
    )
    return F.posexplode(F.array(*values)).alias("block", "value")


def _build_block_index(
    features: DataFrame, item_count: int, radius: int, blocks: int
) -> DataFrame:
    """Each item under every block value that is close enough to its own."""
    widest = range(math.ceil(FINGERPRINT_BITS / blocks))
    flips = [
        bits
        for count in range(radius // blocks + 1)
        for bits in combinations(widest, count)
    ]
    index = (
        features.withColumn("mass", F.col("times") * F.col("weight"))
        .groupBy("item", "size")
        .agg(_fingerprint().alias("item_print"), F.sum("mass").alias("item_weight"))
        .select("*", _block_values("item_print", blocks))
        .withColumn(
            "mask", F.explode(F.lit([sum(1 << bit for bit in bits) for bits in flips]))
        )
        .withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
        .drop("mask")
    )
    return broadcast_if_small(index, item_count * blocks * len(flips))


def _window_fingerprints(hits: DataFrame, top_weight: int, least: float) -> DataFrame:
    """The fingerprint of each window that holds other known shingles than the one before it.

    A known shingle enters the sliding window once and leaves it once, so running sums over these
    events give all windows in linear time. Each also tells which of its document's hits it holds.
    """
    enters = F.greatest(F.col("position") - F.col("size") + 1, F.lit(0))
    events = F.array(
        F.struct(enters.alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("position") + 1).alias("start"), F.lit(-1).alias("change")),
    )
    so_far = "OVER (PARTITION BY doc_key, size ORDER BY start)"
    length = F.least("size", "shingles")
    windows = (
        hits.repartition("doc_key", "size")
        .select("*", F.inline(events))
        .filter(F.col("start") <= F.col("shingles") - length)
        .withColumn("mass", F.col("change") * F.col("weight"))
        .select(
            *_DOC_COLUMNS,
            "size",
            "start",
            length.alias("length"),
            F.expr(f"count_if(change < 0) {so_far}").alias("passed"),
            F.expr(f"sum(change) {so_far}").alias("held"),
            F.expr(f"sum(mass) {so_far}").alias("known_weight"),
            _fingerprint(so_far).alias("fingerprint"),
        )
    )
    total = F.col("known_weight") + (F.col("length") - F.col("held")) * top_weight
    # No item can be more similar to a window than the known share of that window's weight.
    return windows.withColumn("window_weight", total).filter(
        F.col("known_weight") / total >= least
    )


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, features: DataFrame, least: float
) -> DataFrame:
    in_order = F.sort_array(F.collect_list(F.struct("position", "shingle")))["shingle"]
    known = hits.groupBy("doc_key", "size").agg(in_order.alias("known"))
    inside = F.slice(
        "known", (F.col("passed") + 1).cast("int"), F.col("held").cast("int")
    )
    pair = [
        *_DOC_COLUMNS,
        "size",
        "start",
        "item",
        "distance",
        "window_weight",
        "item_weight",
    ]
    union = F.col("window_weight") + F.col("item_weight") - F.col("shared")
    return (
        candidates.join(known, ["doc_key", "size"])
        .select(*pair, F.explode(inside).alias("shingle"))
        .groupBy(*pair, "shingle")
        .count()
        .join(features, ["item", "size", "shingle"])
        .groupBy(*pair)
        .agg(F.sum(F.col("weight") * F.least("count", "times")).alias("shared"))
        .withColumn("similarity", F.col("shared") / union)
        .filter(F.col("similarity") >= least)
    )
