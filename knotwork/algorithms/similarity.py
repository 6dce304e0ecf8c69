"""Neighbourhood-based vertex similarity and k-nearest-neighbour classification.

Each vertex is a sparse feature vector of *entries* `(id, feature, weight)`, one per neighbour.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.algorithms.hub_tree import (
    POSITIVE_PRODUCT,
    BoundedSimilarity,
    top_k_by_tree,
    should_use_tree,
)
from knotwork.functions.vectors import is_finite
from knotwork.graph import PropertyGraph
from knotwork.operators.reads import filter_by_ids
from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.ordinals import number_rows
from knotwork.plans.ranking import comparable, top_per_group, top_ranked
from knotwork.plans.skew import join_aggregates, salt_count_sql
from knotwork.plans.workspace import materialize, materialize_counted

# A feature shared by more vertices than this is a hub. Hubs are pruned before the join to avoid a quadratic blow-up.
HUB_THRESHOLD = 1024
INITIAL_DEPTH_PER_RESULT = 4
DEPTH_GROWTH_FACTOR = 8
# One task aggregates all matches of a vertex with up to this many features. Larger vertices are salted by `lane`.
LANE_FEATURES = 4096


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity measure defined by SQL expressions.

    `size` aggregates a vertex's weights and `value` is an entry's factor in a pairwise product. `score` is derived
    from `overlap`, the sum of those products. `strength` ranks the candidates for a feature, highest first,
    and `ceiling` is an upper bound on the score of a candidate whose strength never exceeds a given column.
    In a `monotonic` measure, an additional shared feature never lowers a score. A measure whose score equals the
    overlap also defines `likeness`, which is used to search a bounding-box tree.
    """

    size: str
    value: str
    score: str
    strength: str
    ceiling: Callable[[str], str]
    compared: Callable[[str], str]
    monotonic: bool = False
    likeness: BoundedSimilarity | None = None


MEASURES = {
    "cosine": SimilarityMeasure(
        size="sqrt(sum(weight * weight))",
        value="try_divide(weight, size)",
        score="overlap",
        strength="abs(other_value)",
        ceiling=lambda strength: f"sum(abs(value) * {strength})",
        compared=comparable,
        likeness=POSITIVE_PRODUCT,
    ),
    "jaccard": SimilarityMeasure(
        size="count(*)",
        value="1L",
        score="overlap / (size + other_size - overlap)",
        strength="-other_size",
        ceiling=lambda strength: f"count({strength}) / (max(size) + greatest(-max({strength}) - count({strength}), 0))",
        compared=lambda score: score,
        monotonic=True,
    ),
}


def neighbor_entries(
    graph: PropertyGraph, e_type: str, weight: str | None = None
) -> DataFrame:
    """Materialize the entries for the source vertices of an edge or reverse type. Null or non-finite weights are 0."""
    edge = graph.schema.edge_type(e_type)
    edge_sets = graph.edge_sets(e_type)
    if edge.has_mixed_ends:
        raise ValueError(
            f"{e_type} joins several pairs of types; take a subgraph with just one."
        )
    edges = union_all(
        df for from_type, _, df in edge_sets if from_type == edge_sets[0][0]
    )
    weight_sql = f"double(`{edge.attribute(weight).name}`)" if weight else "1D"
    entries = edges.selectExpr(
        "from_id AS id",
        "to_id AS feature",
        f"if({is_finite(weight_sql)}, {weight_sql}, 0) AS weight",
    )
    if edge.discriminators:
        entries = entries.groupBy("id", "feature").agg(F.sum("weight").alias("weight"))
    return materialize(entries)


def _get_measure(name: str) -> SimilarityMeasure:
    if name not in MEASURES:
        raise ValueError(f"measure must be one of {list(MEASURES)}, not {name!r}.")
    return MEASURES[name]


def _sizes(entries: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    return entries.groupBy("id").agg(F.expr(measure.size).alias("size"))


def _with_feature_values(
    entries: DataFrame,
    sizes: DataFrame,
    measure: SimilarityMeasure,
    id_column: str = "id",
) -> DataFrame:
    feature_values = entries.join(sizes, "id").selectExpr(
        f"{id_column} AS id", "feature", f"{measure.value} AS value", "size"
    )
    return feature_values.where("value <> 0")


def _filter_by_ids(valued: DataFrame, ids: DataFrame | None) -> DataFrame:
    return valued if ids is None else filter_by_ids(valued, "id", ids)


def _as_candidates(valued: DataFrame) -> DataFrame:
    return valued.toDF("other", "feature", "other_value", "other_size")


def _compute_overlaps(matches: DataFrame) -> DataFrame:
    pairs = matches.where("id <> other").groupBy("id", "other", "size", "other_size")
    return pairs.agg(F.expr("sum(value * other_value) AS overlap"))


def _score_pairs(
    overlaps: DataFrame, measure: SimilarityMeasure
) -> tuple[DataFrame, list]:
    """Return the pairs with a positive score and the sort order for ranking them."""
    pairs = overlaps.selectExpr(
        "id", "other", "overlap", f"{measure.score} AS score"
    ).where("score > 0")
    return pairs, [F.expr(measure.compared("score")).desc(), "other"]


def similar_to(
    entries: DataFrame,
    source,
    measure: str = "cosine",
    top_k: int = 10,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Return `(id, other, overlap, score, rank)` for the vertices most similar to `source`, among `partners` if given."""
    similarity = _get_measure(measure)
    feature_values = _with_feature_values(
        entries, materialize(_sizes(entries, similarity)), similarity
    )
    matches = filter_by_ids(feature_values, "id", [source]).join(
        _as_candidates(_filter_by_ids(feature_values, partners)), "feature"
    )
    return top_ranked(*_score_pairs(_compute_overlaps(matches), similarity), top_k)


def most_similar(
    entries: DataFrame,
    measure: str = "cosine",
    top_k: int = 10,
    queries: DataFrame | None = None,
    partners: DataFrame | None = None,
    hub_holders: int = HUB_THRESHOLD,
) -> DataFrame:
    """Compute the exact `similar_to` result for every vertex, or for each of `queries`, in one job.

    Non-hub features are joined in full. For a hub, only the strongest candidates are evaluated, and an upper bound
    on the rest shows whether any could still enter a vertex's top k. The few vertices left unresolved are retried
    with more candidates until none remain (Fagin's threshold algorithm). Where hubs overlap, many candidates are
    equivalent across all of them, so Jaccard retries evaluate only the first few of each equivalence class.
    Cosine falls back to `top_k_by_tree` instead. Ids are mapped to order-preserving integers during the computation.
    """
    similarity = _get_measure(measure)
    sizes, vertex_count = number_rows(_sizes(entries, similarity), ["id"], "number")
    candidates = materialize(
        _with_feature_values(
            entries, _filter_by_ids(sizes, partners), similarity, "number"
        )
    )
    query_entries = (
        candidates
        if queries is partners
        else materialize(
            _with_feature_values(
                entries, _filter_by_ids(sizes, queries), similarity, "number"
            )
        )
    )
    candidates = _as_candidates(candidates).withColumn(
        "strength", F.expr(similarity.strength)
    )
    top_matches = _find_top_k_matches(
        query_entries, candidates, similarity, top_k, hub_holders, vertex_count
    )
    for id_column in ("id", "other"):
        with_original_ids = top_matches.withColumnRenamed(id_column, "number").join(
            sizes.selectExpr("number", f"id AS {id_column}"), "number"
        )
        top_matches = with_original_ids.select(*top_matches.columns)
    return top_matches


def _find_top_k_matches(
    valued: DataFrame,
    offered: DataFrame,
    chosen: SimilarityMeasure,
    top_k: int,
    hub_holders: int,
    vertices: int,
) -> DataFrame:
    results = []
    query_entries = valued
    depth = INITIAL_DEPTH_PER_RESULT * top_k
    while True:
        frequent_features = (
            offered.groupBy("feature")
            .count()
            .where(f"count > {max(hub_holders, depth)}")
        )
        hubs, hub_count = materialize_counted(frequent_features.select("feature"))
        if not hub_count:
            pairs, order = _score_pairs(
                _candidate_overlaps(query_entries, offered, chosen, top_k), chosen
            )
            return union_all([*results, top_per_group(pairs, ["id"], order, top_k)])
        required, redundant = (
            _split_redundant_entries(offered, hubs, top_k)
            if results and chosen.monotonic
            else (offered, None)
        )
        selected, deferred = _split_hub_entries(required, hubs, depth)
        excluded = deferred if redundant is None else deferred.unionByName(redundant)
        query_hub_entries = materialize(query_entries.join(hubs, "feature"))
        overlaps = materialize(
            _candidate_overlaps(
                query_entries, selected, chosen, top_k, query_hub_entries
            )
        )
        pairs, order = _score_pairs(
            _add_deferred_overlaps(overlaps, query_hub_entries, excluded), chosen
        )
        top_matches = materialize(top_per_group(pairs, ["id"], order, top_k))
        unresolved, unresolved_count = materialize_counted(
            _find_unresolved_vertices(
                top_matches.where(f"rank = {top_k}"),
                query_hub_entries,
                deferred,
                chosen,
            )
        )
        results.append(top_matches.join(unresolved, "id", "left_anti"))
        if not unresolved_count:
            return union_all(results)
        query_entries = _filter_by_ids(valued, unresolved)
        depth = depth * DEPTH_GROWTH_FACTOR
        if chosen.likeness and should_use_tree(unresolved_count, depth, vertices):
            tree_matches = top_k_by_tree(
                query_entries, offered, hubs, chosen.likeness, top_k
            )
            return union_all(
                [*results, tree_matches.withColumn("overlap", F.col("score"))]
            )


def _candidate_overlaps(
    asking: DataFrame,
    offered: DataFrame,
    measure: SimilarityMeasure,
    top_k: int,
    query_hub_entries: DataFrame | None = None,
) -> DataFrame:
    """Compute overlaps for the pairs of query (`asking`) and candidate (`offered`) vertices that may reach the top k.

    The `lane` column is a salt. In lane 0, one task has all of a vertex's matches, so only its `top_k` pairs are
    shuffled. Vertices that are large or have hub features use other lanes, whose sums are partial and must all be kept.
    """
    counts = asking.groupBy("id").count().where(f"count > {LANE_FEATURES}")
    counts = (
        counts
        if query_hub_entries is None
        else counts.union(query_hub_entries.selectExpr("id", "1L"))
    )
    salt_counts = counts.groupBy("id").agg(
        F.expr(
            f"{salt_count_sql(asking.sparkSession, 'max(count)', LANE_FEATURES)} AS lanes"
        )
    )
    salt = F.expr("coalesce(1 + pmod(xxhash64(feature), lanes), 0)")
    matches = _matches(
        join_aggregates(asking, salt_counts, ["id"], "left").withColumn("lane", salt),
        offered,
    )
    pair_keys = ["id", "other", "size", "other_size"]
    partial_sums = (
        matches.where("id <> other")
        .groupBy("lane", *pair_keys)
        .agg(F.expr("sum(value * other_value) AS overlap"))
    )
    rank_window = Window.partitionBy("id", "lane").orderBy(
        F.expr(measure.compared(measure.score)).desc(), "other"
    )
    pruned_sums = partial_sums.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(f"lane > 0 OR place <= {top_k}")
    return pruned_sums.groupBy(*pair_keys).agg(F.sum("overlap").alias("overlap"))


def _matches(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Join queries to candidates on `feature`. Candidate lists are bounded, so they are exploded after the shuffle."""
    columns = ("other", "other_value", "other_size")
    candidate_lists = offered.groupBy("feature").agg(
        F.collect_list(F.struct(*columns)).alias("holders")
    )
    joined = join_aggregates(
        asking,
        candidate_lists.select("feature", *(f"holders.{name}" for name in columns)),
        ["feature"],
    )
    partitioned = partition_by(
        joined.select("id", "lane", "value", "size", *columns), "id", "lane"
    )
    return partitioned.select(
        "id", "lane", "value", "size", F.inline(F.arrays_zip(*columns)).alias(*columns)
    )


def _split_redundant_entries(
    offered: DataFrame, hubs: DataFrame, top_k: int
) -> tuple[DataFrame, DataFrame]:
    """Split candidate entries into those that may be required to find a match and those that are redundant.

    Candidates with the same size and hub set are equivalent: on hub features alone, none can outrank one with a
    smaller id. Each group keeps `top_k + 1` candidates because one may be the query vertex itself.
    """
    hub_entries = offered.join(hubs, "feature")
    hub_set_hash = F.expr(
        "struct(bit_xor(xxhash64(1, feature)), bit_xor(xxhash64(2, feature))) AS hub_set"
    )
    signatures = hub_entries.groupBy("other", "other_size").agg(hub_set_hash)
    representatives = materialize(
        top_per_group(
            signatures, ["hub_set", "other_size"], ["other"], top_k + 1
        ).select("other")
    )
    required = offered.join(hubs, "feature", "left_anti").unionByName(
        hub_entries.join(representatives, "other")
    )
    return required, materialize(
        hub_entries.join(representatives, "other", "left_anti")
    )


def _split_hub_entries(
    offered: DataFrame, hubs: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the entries to evaluate (non-hub entries plus each hub's `depth` strongest) and the deferred rest."""
    hub_entries = offered.join(hubs, "feature")
    strongest = materialize(
        top_per_group(
            hub_entries, ["feature"], [F.desc("strength"), "other"], depth
        ).drop("rank")
    )
    deferred = materialize(
        hub_entries.join(strongest, ["feature", "other"], "left_anti")
    )
    return offered.join(hubs, "feature", "left_anti").unionByName(strongest), deferred


def _add_deferred_overlaps(
    overlaps: DataFrame, query_hub_entries: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Add the contribution of deferred entries to the overlaps of the pairs already found."""
    deferred_matches = (
        overlaps.select("id", "other")
        .join(query_hub_entries, "id")
        .join(deferred, ["feature", "other"])
    )
    pair_keys = ["id", "other", "size", "other_size"]
    return (
        overlaps.unionByName(_compute_overlaps(deferred_matches))
        .groupBy(*pair_keys)
        .agg(F.sum("overlap").alias("overlap"))
    )


def _find_unresolved_vertices(
    kth_matches: DataFrame,
    query_hub_entries: DataFrame,
    deferred: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return the vertices whose k-th match could be outranked by a deferred candidate.

    A deferred candidate scores at most `ceiling`. To reach that bound, it must either be as strong as the best
    deferred candidate of some hub, which implies an id of at least `first_id`, or reach it within `lower_ceiling`.
    """
    best_deferred = deferred.groupBy("feature").agg(
        F.expr("min(struct(-strength AS weakness, other)) AS leader")
    )
    strength_bounds = (
        join_aggregates(deferred, best_deferred, ["feature"])
        .groupBy(
            "feature",
            F.expr("-leader.weakness AS strongest"),
            F.expr("leader.other AS first_id"),
        )
        .agg(
            F.expr(
                "max(if(strength < -leader.weakness, strength, NULL)) AS second_strongest"
            )
        )
    )
    score_bounds = (
        join_aggregates(query_hub_entries, strength_bounds, ["feature"])
        .groupBy("id")
        .agg(
            F.expr(f"{measure.compared(measure.ceiling('strongest'))} AS ceiling"),
            F.expr(
                f"coalesce({measure.compared(measure.ceiling('second_strongest'))}, -1) AS lower_ceiling"
            ),
            F.expr("min(first_id) AS first_id"),
        )
    )
    kth_score = measure.compared("score")
    is_resolved = f"{kth_score} > ceiling OR ({kth_score} = ceiling AND other < first_id AND {kth_score} > lower_ceiling)"
    return (
        score_bounds.join(kth_matches, "id", "left")
        .where(f"NOT coalesce({is_resolved}, false)")
        .select("id")
    )


def _get_neighbor_votes(
    entries: DataFrame, labels: DataFrame, top_k: int, queries: DataFrame, source=None
) -> DataFrame:
    labeled = labels.where("label IS NOT NULL")
    if source is None:
        nearest = most_similar(
            entries, "cosine", top_k, queries, partners=labeled.select("id")
        )
    else:
        nearest = similar_to(
            entries, source, "cosine", top_k, partners=labeled.select("id")
        )
    return nearest.join(labeled.toDF("other", "vote"), "other")


def _majority_vote(votes: DataFrame, keys: list[str]) -> DataFrame:
    return (
        votes.groupBy(*keys, "vote")
        .count()
        .groupBy(*keys)
        .agg(
            F.expr("min(struct(-count, vote)).vote AS predicted"),
            F.expr("max(count) AS votes"),
            F.expr("sum(count) AS voters"),
        )
    )


def knn_labels(
    entries: DataFrame, labels: DataFrame, top_k: int = 10, source=None
) -> DataFrame:
    """Predict labels by k-NN majority vote for the `(id, label)` rows with a null label, or only for `source`."""
    labels = labels.toDF("id", "label")
    query_ids = (
        labels.where("label IS NULL")
        if source is None
        else filter_by_ids(labels, "id", [source])
    ).select("id")
    predictions = _majority_vote(
        _get_neighbor_votes(entries, labels, top_k, query_ids, source), ["id"]
    )
    return query_ids.join(predictions, "id", "left").fillna(0, ["votes", "voters"])


def knn_accuracy(
    entries: DataFrame, labels: DataFrame, min_k: int = 1, max_k: int = 10
) -> DataFrame:
    """Compute the leave-one-out accuracy of `knn_labels` for each k, reusing one neighbour list per vertex."""
    if not 1 <= min_k <= max_k:
        raise ValueError("min_k must be at least 1 and at most max_k.")
    labels = labels.toDF("id", "label").where("label IS NOT NULL")
    neighbor_votes = _get_neighbor_votes(entries, labels, max_k, labels.select("id"))
    votes_by_k = neighbor_votes.selectExpr(
        "id", "vote", f"explode(sequence(greatest(rank, {min_k}), {max_k})) AS k"
    )
    counts_by_k = (
        _majority_vote(votes_by_k, ["id", "k"])
        .join(labels, "id")
        .groupBy("k")
        .agg(
            F.expr("count(*) AS tested"),
            F.expr("count_if(predicted = label) AS correct"),
        )
    )
    k_values = entries.sparkSession.range(min_k, max_k + 1).selectExpr("int(id) AS k")
    is_best = "row_number() OVER (ORDER BY correct DESC, k) = 1 AS is_best"
    return (
        k_values.join(counts_by_k, "k", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(correct, tested) AS accuracy", is_best)
    )
