"""Rank ids within each group using compressed bitmaps instead of a sort.

A group's ids are stored as bits in 64-bit *words*, with 64 words per *container*. A container stores only its
nonzero words, a mask of their slots, and the number of ids before each (see Lemire et al., "Roaring bitmaps", 2016).
Partial bitmaps are merged across tasks with bitwise OR. A rank then takes two directory lookups and two popcounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.ordinals import with_group_ordinal
from knotwork.plans.workspace import materialize_with_metrics

# A directory holds at most 2**DIRECTORY_BITS containers or child directories.
DIRECTORY_BITS = 13
# Null ids go in a dedicated container that sorts before that of the smallest possible id.
CONTAINER_SQL = f"coalesce(shiftright(id, 12), {-(2**51) - 1})"
SLOT_SQL = "int(coalesce(shiftright(id, 6) & 63, 0))"
BIT_MASK_SQL = "coalesce(shiftleft(1L, int(id & 63)), 0)"


def build_bitmap_containers(df: DataFrame) -> DataFrame:
    """Aggregate `(group, id)` rows into `(group, container, slots, words, before, members, is_exact)` bitmaps.

    A word's `members` is its row count. Null or duplicate ids make it exceed the popcount, so the word is inexact.
    """
    words_df = df.groupBy(
        "group", F.expr(f"{CONTAINER_SQL} AS container"), F.expr(f"{SLOT_SQL} AS slot")
    ).agg(
        F.expr(f"struct(bit_or({BIT_MASK_SQL}) AS bits, count(*) AS members) AS word")
    )
    sorted_words_sql = "transform(filter(sequence(0, 63), slot -> getbit(slots, slot) = 1), slot -> by_slot[slot]) AS words"
    prefix_sums_sql = "aggregate(words, array(0L), (sums, word) -> array_append(sums, element_at(sums, -1) + word.members))"
    return (
        words_df.groupBy("group", "container")
        .agg(
            F.expr("bit_or(shiftleft(1L, slot)) AS slots"),
            F.expr("map_from_entries(collect_list(struct(slot, word))) AS by_slot"),
            F.expr("sum(word.members) AS members"),
            F.expr("sum(word.members) = sum(bit_count(word.bits)) AS is_exact"),
        )
        .selectExpr("* EXCEPT (by_slot)", sorted_words_sql)
        .withColumn("before", F.expr(prefix_sums_sql))
    )


def with_ranks(df: DataFrame, tie_break: str) -> DataFrame:
    """Add `position` (zero-based rank by id in the group) and group `size` to materialized `(group, id, ...)` rows.

    Groups must be non-null. Null ids sort first. Bitmaps cannot represent duplicates, so only the rows of words with
    null or duplicate ids fall back to a sort within the word, with ties broken by the `tie_break` column.
    """
    containers_df, metrics = materialize_with_metrics(
        build_bitmap_containers(df),
        span="zeroifnull(max(container) - min(container))",
        inexact="count_if(NOT is_exact)",
    )
    offsets_df = _starts(
        containers_df.select("group", "container", "members"), metrics["span"]
    )
    word_index_sql = f"bit_count(slots & (~shiftleft(-1L, {SLOT_SQL})))"
    ranked_df = (
        df.withColumn("container", F.expr(CONTAINER_SQL))
        .join(
            containers_df.join(offsets_df, ["group", "container"]),
            ["group", "container"],
        )
        .selectExpr(
            *df.columns,
            "size",
            f"start + before[{word_index_sql}] AS word_start",
            f"words[{word_index_sql}].members = bit_count(words[{word_index_sql}].bits) AS is_exact",
            f"bigint(bit_count(words[{word_index_sql}].bits & (~shiftleft(-1L, int(id & 63))))) AS in_word",
        )
    )
    if metrics["inexact"]:
        inexact_df = ranked_df.where("NOT is_exact").drop("in_word")
        reranked_df = with_group_ordinal(
            inexact_df, ["group", "word_start"], ["id", tie_break], "in_word"
        )
        ranked_df = ranked_df.where("is_exact").unionByName(reranked_df)
    return ranked_df.selectExpr(*df.columns, "word_start + in_word AS position", "size")


def _starts(counts_df: DataFrame, span: int) -> DataFrame:
    """Compute `(group, container, start, size)` offsets from `members`. `span` is the range of container numbers."""
    if span < 2**DIRECTORY_BITS:
        size_sql = "sum(members) OVER (PARTITION BY group) AS size"
        entries_df = counts_df.selectExpr(
            "*", "0 AS directory", "0L AS start", size_sql
        )
    else:
        counts_df = counts_df.withColumn(
            "directory", F.shiftright("container", DIRECTORY_BITS)
        )
        totals_df = counts_df.groupBy(
            "group", F.col("directory").alias("container")
        ).agg(F.sum("members").alias("members"))
        parent_offsets_df = _starts(
            totals_df, span >> DIRECTORY_BITS
        ).withColumnRenamed("container", "directory")
        entries_df = counts_df.join(parent_offsets_df, ["group", "directory"])
    running_total = F.sum("members").over(
        Window.partitionBy("group", "directory").orderBy("container")
    )
    return entries_df.select(
        "group",
        "container",
        (F.col("start") + running_total - F.col("members")).alias("start"),
        "size",
    )
