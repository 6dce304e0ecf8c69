"""Approximate top-k Jaccard similarity search using MinHash LSH, with cost linear in the number of vertices.

A vertex's *signature* holds the minimum hash of its features under each of many hash functions. Two signatures match
at a position with probability equal to their Jaccard similarity (Broder, 1997). A *band* starts at every position, and
vertices that match on a band share a bucket. Bands are widened while their bucket is oversized, so hub features do not
produce large buckets.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.similarity import most_similar
from knotwork.functions.draws import random_bits
from knotwork.functions.vectors import unrolled_array
from knotwork.plans.arrays import flatten_lists, rebatch_by_key
from knotwork.plans.crates import repartition_packed
from knotwork.plans.frames import get_shuffle_partitions, union_all
from knotwork.plans.ordinals import with_group_ordinal, with_ordinal
from knotwork.plans.ranking import top_per_group
from knotwork.plans.skew import fan_out_join
from knotwork.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

RANK_ORDER = ("-score", "other")
# Candidates scored up front per top-k result, to set the score threshold for the remaining candidates.
INITIAL_CANDIDATES_PER_RESULT = 2
# Sets with up to this many features are intersected as arrays. Larger sets are intersected with a join.
LISTED_FEATURES = 2048


def most_similar_estimate(
    entries: DataFrame,
    top_k: int = 10,
    recall: float = 0.9,
    hashes: int = 192,
    bucket_size: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Approximate `most_similar` for Jaccard similarity, returning `(id, other, overlap, score, rank)` rows.

    Scores are exact, but some matches may be missed. A pair is scored if it shares about as many buckets as a top-k
    match would, so any match that beats the k-th result is found with probability at least `recall`. Vertices whose
    matches are too weak or too few for this guarantee fall back to `most_similar`; more `hashes` make that rarer.
    """
    if not 0 < recall < 1 or not 0 < top_k < bucket_size or hashes < 1:
        raise ValueError(
            "Take a recall between 0 and 1, some hashes, and buckets that are larger than the lists."
        )
    sizes = with_ordinal(
        entries.groupBy("id").agg(F.count("*").alias("size")), ["id"], "number"
    )
    sets = entries.join(sizes, "id").selectExpr("number AS id", "feature")
    sets = materialize(sets.repartitionByRange("id", "feature"))
    order = [F.expr(sql) for sql in RANK_ORDER]
    buckets = materialize(
        build_band_buckets(compute_signatures(sets, hashes, seed), hashes, bucket_size)
    )
    candidates = count_shared_buckets(buckets)
    initial_count = INITIAL_CANDIDATES_PER_RESULT * top_k
    initial_pairs = candidates.selectExpr(
        "id", f"explode(slice(others, 1, {initial_count})) AS other"
    )
    score_pairs = _make_exact_scorer(sets, sizes)
    initial_scores = materialize(score_pairs(_with_set_sizes(initial_pairs, sizes)))

    kth_scores = (
        top_per_group(initial_scores, ["id"], order, top_k)
        .where(f"rank = {top_k}")
        .selectExpr("id", "score AS to_beat")
    )
    thresholds = materialize(
        _min_shared_buckets(buckets, kth_scores, hashes, 1 - recall)
    )
    eligible_count = "size(filter(shared, buckets -> buckets >= least_shared))"
    extra_expr = f"explode(slice(others, {initial_count + 1}, greatest({eligible_count} - {initial_count}, 0))) AS other"
    extra_pairs = _with_set_sizes(
        candidates.join(thresholds, "id").selectExpr("id", "to_beat", extra_expr), sizes
    )
    size_filtered = extra_pairs.where(
        "least(size, other_size) / greatest(size, other_size) >= to_beat"
    )
    result = top_per_group(
        initial_scores.join(thresholds, "id", "left_semi").union(
            score_pairs(size_filtered)
        ),
        ["id"],
        order,
        top_k,
    )

    fallback_ids, fallback_count = materialize_counted(
        sizes.selectExpr("number AS id").join(thresholds, "id", "left_anti")
    )
    if fallback_count:
        result = result.unionByName(
            most_similar(sets, "jaccard", top_k, queries=fallback_ids)
        )
    for id_col in ("id", "other"):
        restored = result.withColumnRenamed(id_col, "number").join(
            sizes.selectExpr("number", f"id AS {id_col}"), "number"
        )
        result = restored.select(*result.columns)
    return result


def compute_signatures(sets: DataFrame, hashes: int, seed: int) -> DataFrame:
    """Compute and materialize MinHash `(id, signature)` rows from `(id, feature)` rows.

    `min` supports partial aggregation, so a large set can span multiple tasks.
    """
    hashed = sets.selectExpr("id", f"{random_bits(seed, 'feature')} AS bits")
    signature = unrolled_array(hashes, lambda index: f"min(xxhash64(bits, {index}))")
    return materialize(hashed.groupBy("id").agg(F.expr(signature).alias("signature")))


def build_band_buckets(
    signatures: DataFrame, hashes: int, bucket_size: int
) -> DataFrame:
    """Return one `(width, ids)` row per LSH bucket, where `width` is the width of its band.

    Each vertex is in one bucket per signature position. Vertices with identical signatures are interchangeable, so
    oversized buckets of such vertices are split by id.
    """
    members = signatures.selectExpr("id", "posexplode(signature) AS (band, least)")
    finalized = []
    members = members.selectExpr("id", "band", "xxhash64(band, least) AS bucket")
    for width, next_width in _band_widths(hashes):
        members = materialize(members) if finalized else members
        counts = members.groupBy("bucket").count()
        oversized, oversized_count = materialize_counted(
            counts.where(f"count > {bucket_size}")
        )
        finalized.append(
            members.join(oversized, "bucket", "left_anti").selectExpr(
                "id", "bucket", f"{width} AS width"
            )
        )
        if not oversized_count:
            break
        overflow = materialize(members.join(oversized, "bucket"))
        band = f"slice(signature || signature, band + 1, {next_width})"
        members = overflow.join(signatures, "id").selectExpr(
            "id", "band", f"xxhash64(band, {band}) AS bucket"
        )
    else:
        sub_bucket = f"place * ((count - 1) div {bucket_size} + 1) div count"
        numbered = with_group_ordinal(overflow, ["bucket"], ["id"], "place")
        finalized.append(
            numbered.selectExpr(
                "id", f"xxhash64(bucket, {sub_bucket}) AS bucket", "0 AS width"
            )
        )
    grouped = union_all(finalized).repartition("bucket").groupBy("bucket", "width")
    return grouped.agg(F.collect_list("id").alias("ids")).drop("bucket")


def count_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Materialize each vertex's candidates (`others`) and shared bucket counts (`shared`), highest count first.

    A vertex is in a fixed number of bounded-size buckets, so one task can count its collisions without shuffling
    individual pairs.
    """
    members = buckets.where("size(ids) > 1").selectExpr("explode(ids) AS id", "ids")
    num_partitions = get_shuffle_partitions(buckets.sparkSession)
    collisions = repartition_packed(
        members.selectExpr("id", "array_remove(ids, id) AS ids"),
        num_partitions,
        f"id % {num_partitions}",
    )
    schema = "id bigint, others array<bigint>, shared array<bigint>"
    return materialize(
        collisions.sortWithinPartitions("id").mapInArrow(_count_collisions, schema)
    )


def _count_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "id"):
        (ids, id_indices), (rows, others) = np.unique(
            batch["id"].to_numpy(), return_inverse=True
        ), flatten_lists(batch["ids"])
        stride = others.max() + 1
        pair_keys, counts = np.unique(
            id_indices[rows] * stride + others, return_counts=True
        )
        order, offsets = np.lexsort((-counts, pair_keys // stride)), np.searchsorted(
            pair_keys, np.arange(len(ids) + 1) * stride
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[order])
            for column in (pair_keys % stride, counts)
        )
        yield pa.record_batch([ids, *list_arrays], names=["id", "others", "shared"])


def _band_widths(hashes: int) -> Iterator[tuple[int, int]]:
    """Yield `(width, next_width)` pairs. Widths grow by about 50% per step to avoid over-splitting buckets."""
    width = 1
    while width < hashes:
        yield width, (width := min(width + max(width // 2, 1), hashes))
    yield hashes, hashes


def _with_set_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    id_sizes = sizes.selectExpr("number AS id", "size")
    other_sizes = sizes.selectExpr("number AS other", "size AS other_size")
    return pairs.join(id_sizes, "id").join(other_sizes, "other")


def _make_exact_scorer(
    sets: DataFrame, sizes: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes exact Jaccard scores for candidate pairs.

    Each pair's smaller set is looked up in the larger one, so a hub's set is never scanned.
    """
    large_ids = materialize(
        sizes.where(f"size > {LISTED_FEATURES}").selectExpr("number AS id")
    )
    small_sets = sets.join(large_ids, "id", "left_anti")
    feature_arrays = materialize(
        small_sets.groupBy("id").agg(F.collect_list("feature").alias("features"))
    )
    side_exprs = (
        "if(size <= other_size, id, other) AS smaller",
        "if(size <= other_size, other, id) AS larger",
    )
    fits_in_array = f"greatest(size, other_size) <= {LISTED_FEATURES} AS is_listed"

    def score_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.selectExpr(
            "id", "size + other_size AS both_sizes", *side_exprs, fits_in_array
        )
        query_flags = (
            F.expr(f"bool_or(id = {side}) AS {side}_asks")
            for side in ("smaller", "larger")
        )
        pairs = pairs.groupBy(*pairs.columns[1:]).agg(*query_flags)
        pairs, metrics = materialize_with_metrics(
            pairs, unlisted="count_if(NOT is_listed)"
        )
        array_pairs = pairs.where("is_listed").join(
            feature_arrays.toDF("smaller", "few"), "smaller"
        )
        array_pairs = array_pairs.join(feature_arrays.toDF("larger", "many"), "larger")
        overlaps = [
            array_pairs.selectExpr(
                *pairs.columns, "bigint(size(array_intersect(many, few))) AS overlap"
            )
        ]
        if metrics["unlisted"]:
            large_pairs = pairs.where("NOT is_listed")
            probe_features = fan_out_join(
                large_pairs,
                sets.toDF("smaller", "feature"),
                "smaller",
                deal_by="feature",
            )
            common_features = probe_features.join(
                sets.toDF("larger", "feature"), ["larger", "feature"], "left_semi"
            )
            overlaps.append(
                common_features.groupBy(*pairs.columns).agg(
                    F.count("*").alias("overlap")
                )
            )
        both_directions = "stack(2, smaller_asks, smaller, larger, larger_asks, larger, smaller) AS (asks, id, other)"
        scored = union_all(overlaps).selectExpr(
            both_directions, "overlap", "overlap / (both_sizes - overlap) AS score"
        )
        return scored.where("if(asks, overlap, 0) > 0").drop("asks")

    return score_pairs


def _min_shared_buckets(
    buckets: DataFrame, kth_scores: DataFrame, hashes: int, max_miss_rate: float
) -> DataFrame:
    """Return the minimum number of buckets a candidate must share with each vertex to be scored.

    A match with similarity `to_beat` falls below this threshold with probability at most `max_miss_rate`. Vertices
    with no positive threshold are omitted.
    """
    widened_bands = (
        buckets.where("width <> 1")
        .selectExpr("width", "explode(ids) AS id")
        .groupBy("id", "width")
        .count()
    )
    bands = kth_scores.join(widened_bands, "id", "left")
    mean_expr = f"({hashes} - zeroifnull(sum(count))) * to_beat + zeroifnull(sum(count * pow(to_beat, width)))"
    expected = bands.groupBy("id", "to_beat").agg(F.expr(f"{mean_expr} AS expected"))
    poisson_means = ", ".join(
        f"{_poisson_mean(count, max_miss_rate)}D" for count in range(1, hashes + 1)
    )
    threshold_expr = f"size(filter(array({poisson_means}), mean -> mean <= expected)) AS least_shared"
    return expected.selectExpr("id", "to_beat", threshold_expr).where(
        "least_shared > 0"
    )


def _poisson_mean(count: int, probability: float) -> float:
    """Find the Poisson mean for which P(X < `count`) equals `probability`, using bisection."""
    low = 0.0
    high = 4 * (count - math.log(probability))
    while high - low > 1e-3:
        mean = (low + high) / 2
        log_pmf = accumulate(
            (math.log(mean / n) for n in range(1, count)), initial=-mean
        )
        low, high = (
            (mean, high) if sum(map(math.exp, log_pmf)) > probability else (low, mean)
        )
    return high
