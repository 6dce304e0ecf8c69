"""Recommendations by user-based collaborative filtering.

Ratings are entries `(id, feature, weight)`: a user, an item and a rating. The similarity of two users is the
cosine of their ratings over co-rated items. A user's peers are the most similar users, and each item that a
peer rated and the user did not is scored by the peers' mean rating. Ties are broken by the smaller id.

When recommending for all users, a self-join of a popular item's raters must be avoided. Cosine similarity is at most 1,
and most users with a single co-rated item reach 1. So a user is only compared with users up to a cutoff id (the
`horizon` column): once a full set of peers with similarity 1 is found within it, no later user can qualify. The cutoff
is the smallest id at which one of the user's items has `depth` raters, and it is raised only for the few unresolved
users. Many remain unresolved when most users rate the same popular items differently; these use `top_k_by_tree`.

Users with the same most popular item have largely the same peers. They are ranked together in *blocks*, and each list
of raters or ratings is shuffled to a block only once, regardless of how many of its users need it.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.hub_tree import SHARED_COSINE, top_k_by_tree, should_use_tree
from knotwork.operators.reads import filter_by_ids
from knotwork.plans.arrays import KeyedLists, flatten_lists, top_keys
from knotwork.plans.crates import map_blocks_with_lookup
from knotwork.plans.frames import partition_by, get_shuffle_partitions, union_all
from knotwork.plans.ordinals import with_group_ordinal, with_ordinal
from knotwork.plans.ranking import SCORE_DECIMALS, comparable, top_per_group
from knotwork.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

INITIAL_DEPTH_PER_PEER = 2
DEPTH_GROWTH_FACTOR = 8
# Users with up to this many ratings have lists short enough to rank in memory. Users with more are handled by joins.
PROLIFIC_RATINGS = 512
# Maximum ratings sent to one block, in the worst case where every list has the maximum length and none is shared.
RATINGS_PER_BLOCK = 2**26
# Approximate number of ratings in the lookup shard from which one task serves lists.
RATINGS_PER_SHARD = 2**21
USERS_PER_BATCH = 64


def recommend(
    entries: DataFrame, source, peers: int = 50, top_k: int = 10
) -> DataFrame:
    """Return the top items for the user `source` as `(id, feature, score, raters, rank)`."""
    user_ratings = filter_by_ids(entries, "id", [source])
    top_peers = materialize(
        _top_k_peers(user_ratings.join(_as_peer_ratings(entries), "feature"), peers)
    )
    return _top_k_items(_get_candidate_ratings(top_peers, entries), user_ratings, top_k)


def recommend_all(entries: DataFrame, peers: int = 50, top_k: int = 10) -> DataFrame:
    """Return the same result as `recommend` for every user. Ids are mapped to order-preserving integers internally."""
    rating_counts = entries.groupBy("id").agg(F.count("*").alias("rated"))
    metric_exprs = {
        "most": "coalesce(max(rated), 1)",
        "users": "count(*)",
        "ratings": "coalesce(sum(rated), 0)",
    }
    rating_counts, metrics = materialize_with_metrics(rating_counts, **metric_exprs)
    users = with_ordinal(rating_counts, ["id"], "user_no")
    items = with_ordinal(entries.select("feature").distinct(), ["feature"], "item_no")
    indexed = entries.join(users, "id").join(items, "feature")
    ratings = materialize(
        indexed.selectExpr("user_no AS id", "item_no AS feature", "weight", "rated")
    )

    depth = INITIAL_DEPTH_PER_PEER * peers
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    block_capacity = RATINGS_PER_BLOCK // max(
        depth * min(metrics["most"], PROLIFIC_RATINGS), 1
    )
    users_per_block = (
        min(
            block_capacity,
            metrics["users"] // get_shuffle_partitions(entries.sparkSession),
        )
        + 1
    )
    num_shards = max(metrics["ratings"] // RATINGS_PER_SHARD + 1, parallelism)
    item_raters = _first_raters_per_item(ratings, depth)
    profiles = _build_user_profiles(ratings, item_raters, depth, users_per_block)
    peer_lists = _find_all_peers(
        ratings, profiles, item_raters, num_shards, peers, metrics["users"]
    )
    results = []
    if metrics["most"] > PROLIFIC_RATINGS:
        heavy_users = profiles.where(f"rated > {PROLIFIC_RATINGS}").selectExpr(
            "id AS peer"
        )
        neighborhoods = peer_lists.selectExpr(
            "id", "explode(peers || array(id)) AS peer"
        )
        skewed_ids = materialize(
            neighborhoods.join(heavy_users, "peer", "left_semi").select("id").distinct()
        )
        skewed_pairs = peer_lists.join(skewed_ids, "id").selectExpr(
            "id", "explode(peers) AS peer"
        )
        peers_with_counts = _with_rating_counts(
            skewed_pairs, users.select("user_no", "rated")
        )
        peer_lists = peer_lists.join(skewed_ids, "id", "left_anti")
        results.append(
            _top_k_items(
                _get_pruned_candidate_ratings(peers_with_counts, ratings, top_k),
                ratings,
                top_k,
            )
        )
    top_items = union_all(
        [_top_k_items_from_lists(peer_lists, profiles, num_shards, top_k), *results]
    )
    renamed = top_items.withColumnsRenamed({"id": "user_no", "feature": "item_no"})
    return (
        renamed.join(users, "user_no").join(items, "item_no").select(*top_items.columns)
    )


def _as_peer_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("id AS peer", "feature", "weight AS peer_weight")


def _rank_order(score: str, tie: str) -> list:
    return [F.expr(comparable(score)).desc(), tie]


def _top_k_peers(shared_ratings: DataFrame, peers: int) -> DataFrame:
    norms = "sqrt(sum(weight * weight)) * sqrt(sum(peer_weight * peer_weight))"
    cosine = F.expr(f"try_divide(sum(weight * peer_weight), {norms}) AS score")
    similarities = (
        shared_ratings.where("id <> peer")
        .groupBy("id", "peer")
        .agg(cosine)
        .where("score IS NOT NULL")
    )
    return top_per_group(similarities, ["id"], _rank_order("score", "peer"), peers)


def _find_all_peers(
    ratings: DataFrame,
    profiles: DataFrame,
    audiences: DataFrame,
    shelves: int,
    peers: int,
    users: int,
) -> DataFrame:
    """Return `(id, block, peers)` for every user who may have peers."""
    queries = profiles.where(f"rated <= {PROLIFIC_RATINGS}").selectExpr(
        "id",
        "block",
        f"coalesce(horizon, {users}) AS horizon",
        "near.feature AS keys",
        "near.weight AS values",
    )
    rank_block = partial(_rank_in_batches, partial(_rank_peers_batch, peers, users))
    schema = "id bigint, block bigint, peers array<bigint>, is_sure boolean"
    first_pass = materialize(
        map_blocks_with_lookup(queries, "keys", audiences, shelves, rank_block, schema)
    )
    remaining = union_all(
        df.select("id")
        for df in (first_pass.where("NOT is_sure"), profiles.where("size(entries) = 0"))
    )
    unresolved, num_unresolved = materialize_counted(remaining)
    resolved = first_pass.where("is_sure").drop("is_sure")
    if not num_unresolved:
        return resolved
    fallback_peers = _find_peers_beyond_cutoff(
        ratings, unresolved, num_unresolved, peers, users
    )
    peer_lists = fallback_peers.groupBy("id").agg(F.collect_list("peer").alias("peers"))
    return resolved.unionByName(
        materialize(peer_lists.join(profiles.select("id", "block"), "id"))
    )


def _find_peers_beyond_cutoff(
    ratings: DataFrame,
    unresolved: DataFrame,
    num_unresolved: int,
    peers: int,
    users: int,
) -> DataFrame:
    depth = INITIAL_DEPTH_PER_PEER * peers
    results = []
    while num_unresolved:
        query_ratings = materialize(ratings.join(unresolved, "id"))
        depth = depth * DEPTH_GROWTH_FACTOR
        if should_use_tree(num_unresolved, depth, users):
            return union_all(
                [*results, _find_peers_by_tree(query_ratings, ratings, peers)]
            )
        nonzero_ratings = query_ratings.where("weight <> 0")
        first_raters, cutoffs = _compute_cutoffs(
            nonzero_ratings,
            filter_by_ids(ratings, "feature", nonzero_ratings.select("feature")),
            depth,
        )
        top_peers = materialize(
            _top_k_peers(
                _shared_ratings_within_cutoff(
                    cutoffs, query_ratings, first_raters, ratings
                ),
                peers,
            )
        )
        resolved = top_peers.where(
            f"rank = {peers} AND {comparable('score')} >= {comparable('1D')}"
        )
        unresolved = cutoffs.where("horizon IS NOT NULL").join(
            resolved, "id", "left_anti"
        )
        unresolved, num_unresolved = materialize_counted(unresolved.select("id"))
        results.append(
            top_peers.join(unresolved, "id", "left_anti").select("id", "peer")
        )
    return union_all(results)


def _find_peers_by_tree(
    query_ratings: DataFrame, ratings: DataFrame, peers: int
) -> DataFrame:
    popular_items = (
        ratings.groupBy("feature")
        .count()
        .where(f"count > {INITIAL_DEPTH_PER_PEER * peers}")
        .select("feature")
    )
    queries = query_ratings.selectExpr("id", "feature", "weight AS value")
    candidates = ratings.selectExpr("id AS other", "feature", "weight AS other_value")
    return top_k_by_tree(
        queries, candidates, materialize(popular_items), SHARED_COSINE, peers
    ).selectExpr("id", "other AS peer")


def _compute_cutoffs(
    query_ratings: DataFrame, ratings: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's first `depth` ratings and each query user's cutoff, which is null if those cover all."""
    first_raters = materialize(
        top_per_group(ratings.drop("rated"), ["feature"], ["id"], depth)
    )
    last_raters = first_raters.where(f"rank = {depth}").selectExpr(
        "feature", "id AS last_rater"
    )
    by_user = query_ratings.join(last_raters, "feature", "left").groupBy("id", "rated")
    return first_raters, materialize(by_user.agg(F.min("last_rater").alias("horizon")))


def _first_raters_per_item(ratings: DataFrame, depth: int) -> DataFrame:
    """Materialize one `(id, keys, values)` row per item, with its first `depth` raters by id and their ratings."""
    first_raters = top_per_group(ratings.drop("rated"), ["feature"], ["id"], depth)
    rater_lists = first_raters.groupBy("feature").agg(
        F.expr("sort_array(collect_list(struct(id, weight))) AS entries")
    )
    return materialize(
        rater_lists.selectExpr(
            "feature AS id", "entries.id AS keys", "entries.weight AS values"
        )
    )


def _build_user_profiles(
    ratings: DataFrame, audiences: DataFrame, depth: int, users_per_block: int
) -> DataFrame:
    """Build one materialized row per user, with their cutoff (`horizon`) and `block`.

    For users with at most `PROLIFIC_RATINGS` ratings, `entries` lists their ratings and `near` lists those whose item
    has a rater within the cutoff.
    """
    rater_ranges = audiences.selectExpr(
        "id AS feature",
        "size(keys) AS raters",
        "keys[0] AS first_rater",
        "element_at(keys, -1) AS last_rater",
    )
    entry_sql = (
        f"if(rated <= {PROLIFIC_RATINGS}, struct(feature, weight, first_rater), NULL)"
    )
    users = (
        ratings.join(rater_ranges, "feature")
        .withColumn("last_rater", F.expr(f"if(raters = {depth}, last_rater, NULL)"))
        .groupBy("id", "rated")
        .agg(
            F.expr("min(last_rater) AS horizon"),
            F.expr("min(struct(-raters, last_rater, feature)).feature AS most_popular"),
            F.expr(f"sort_array(collect_list({entry_sql})) AS entries"),
        )
    )
    return with_ordinal(users, ["most_popular", "id"], "place").selectExpr(
        "*",
        f"place div {users_per_block} AS block",
        "filter(entries, entry -> horizon IS NULL OR entry.first_rater <= horizon) AS near",
    )


def _rank_in_batches(
    rank: Callable[..., pa.RecordBatch], users: pa.Table, lists: pa.Table
) -> pa.Table:
    lists = KeyedLists(lists)
    return pa.table(
        pa.concat_batches(
            [rank(batch, lists) for batch in users.to_batches(USERS_PER_BATCH)]
        )
    )


def _rank_peers_batch(
    peers: int, no_horizon: int, users: pa.RecordBatch, audiences: KeyedLists
) -> pa.RecordBatch:
    ids = users["id"].to_numpy()
    cutoffs = users["horizon"].to_numpy()
    (rows, items), (_, user_weights) = flatten_lists(users["keys"]), flatten_lists(
        users["values"]
    )
    entry_indices, peer_ids, peer_weights = audiences.of(items)
    rows = rows[entry_indices]
    is_candidate = (peer_ids <= cutoffs[rows]) & (peer_ids != ids[rows])
    top_peers = top_keys(
        rows[is_candidate],
        peer_ids[is_candidate],
        [peer_weights[is_candidate], user_weights[entry_indices[is_candidate]]],
        _cosine_similarities,
        peers,
    )
    is_resolved = cutoffs == no_horizon
    scale = 10**SCORE_DECIMALS
    is_resolved[
        top_peers.rows[
            (top_peers.ranks == peers) & (np.rint(top_peers.scores * scale) >= scale)
        ]
    ] = True
    peer_lists = pa.ListArray.from_arrays(
        np.searchsorted(top_peers.rows, np.arange(len(ids) + 1)), top_peers.keys
    )
    return pa.record_batch(
        {
            "id": ids,
            "block": users["block"],
            "peers": peer_lists,
            "is_sure": is_resolved,
        }
    )


def _cosine_similarities(
    total: Callable, theirs: np.ndarray, own: np.ndarray
) -> np.ndarray:
    return total(own * theirs) / (
        np.sqrt(total(own * own)) * np.sqrt(total(theirs * theirs))
    )


def _shared_ratings_within_cutoff(
    cutoffs: DataFrame,
    query_ratings: DataFrame,
    first_raters: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return the ratings of co-rated items for candidate peers within each user's cutoff.

    A zero rating alone cannot produce a peer, so zero ratings are only joined for candidates already found.
    """
    nonzero_ratings = partition_by(
        query_ratings.where("weight <> 0").join(cutoffs.drop("rated"), "id"),
        "id",
        "feature",
    )
    shared_ratings = nonzero_ratings.join(
        _as_peer_ratings(first_raters), "feature"
    ).where("horizon IS NULL OR peer <= horizon")
    zero_ratings = (
        shared_ratings.select("id", "peer")
        .distinct()
        .join(query_ratings.where("weight = 0"), "id")
    )
    return union_all(
        [
            shared_ratings,
            zero_ratings.join(_as_peer_ratings(ratings), ["peer", "feature"]),
        ]
    )


def _top_k_items_from_lists(
    chosen: DataFrame, profiles: DataFrame, shelves: int, top_k: int
) -> DataFrame:
    neighborhoods = chosen.selectExpr(
        "id", "block", "sort_array(peers || array(id)) AS circle"
    )
    rating_lists = profiles.selectExpr(
        "id", "entries.feature AS keys", "entries.weight AS values"
    )
    schema = "id bigint, feature bigint, score double, raters bigint, rank int"
    return map_blocks_with_lookup(
        neighborhoods,
        "circle",
        rating_lists,
        shelves,
        partial(_rank_in_batches, partial(_rank_items_batch, top_k)),
        schema,
    )


def _rank_items_batch(
    top_k: int, users: pa.RecordBatch, tastes: KeyedLists
) -> pa.RecordBatch:
    """Rank items for a batch of users. A user's own ratings are set to NaN to exclude items they already rated."""
    ids, (rows, raters) = users["id"].to_numpy(), flatten_lists(users["circle"])
    rater_indices, items, weights = tastes.of(raters)
    weights[(raters == ids[rows])[rater_indices]] = np.nan
    top_items = top_keys(rows[rater_indices], items, [weights], _mean_weights, top_k)
    return pa.record_batch(
        [ids[top_items.rows], *top_items[1:]],
        names=["id", "feature", "score", "raters", "rank"],
    )


def _mean_weights(total: Callable, weights: np.ndarray) -> np.ndarray:
    return total(weights) / total(np.ones_like(weights))


def _get_candidate_ratings(peers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return `(id, feature, peer_weight)` for every rating by one of a user's peers."""
    return (
        partition_by(peers.select("id", "peer"), "id")
        .join(_as_peer_ratings(ratings), "peer")
        .drop("peer")
    )


def _top_k_items(candidates: DataFrame, seen: DataFrame, top_k: int) -> DataFrame:
    scores = candidates.groupBy("id", "feature").agg(
        F.avg("peer_weight").alias("score"), F.count("*").alias("raters")
    )
    unseen = scores.join(seen, ["id", "feature"], "left_anti")
    return top_per_group(unseen, ["id"], _rank_order("score", "feature"), top_k)


def _with_rating_counts(peers: DataFrame, rating_counts: DataFrame) -> DataFrame:
    """Add each peer's rating count, and the combined count of the user and the other peers."""
    return materialize(
        peers.join(rating_counts.toDF("peer", "peer_rated"), "peer")
        .join(rating_counts.toDF("id", "rated"), "id")
        .selectExpr(
            "* EXCEPT (rated)",
            "sum(peer_rated) OVER (PARTITION BY id) - peer_rated + rated AS others_rated",
        )
    )


def _get_pruned_candidate_ratings(
    peers_with_counts: DataFrame, ratings: DataFrame, top_k: int
) -> DataFrame:
    """Like `_get_candidate_ratings`, but prune the ratings of a dominant peer that cannot affect the result.

    A dominant peer has far more ratings than the user and all other peers combined. If only that peer rated an item,
    the rating is the score. So apart from items that the user or other peers rated, only its `top_k` best are needed.
    """
    peers_with_counts = peers_with_counts.selectExpr(
        "*", f"others_rated + {top_k} AS enough"
    )
    dominant_peers = peers_with_counts.where("peer_rated > 2 * enough")
    regular_candidates = _get_candidate_ratings(
        peers_with_counts.where("peer_rated <= 2 * enough"), ratings
    )
    dominant_ratings = filter_by_ids(
        _as_peer_ratings(ratings), "peer", dominant_peers.select("peer")
    )
    ranked = materialize(
        with_group_ordinal(
            dominant_ratings, ["peer"], _rank_order("peer_weight", "feature"), "place"
        )
    )
    top_positions = partition_by(dominant_peers, "id").selectExpr(
        "id", "peer", "explode(sequence(0, enough - 1)) AS place"
    )
    co_rated = (
        regular_candidates.select("id", "feature")
        .distinct()
        .join(dominant_peers, "id")
        .join(ranked, ["peer", "feature"])
    )
    dominant_candidates = (
        top_positions.join(ranked, ["peer", "place"]),
        co_rated.where("place >= enough"),
    )
    return union_all(
        [
            regular_candidates,
            *(df.select(*regular_candidates.columns) for df in dominant_candidates),
        ]
    )
