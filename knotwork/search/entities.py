"""Extract entities and relationships from term co-occurrence within passages (document lines)."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.plans.frames import partition_by
from knotwork.plans.ordinals import with_ordinal
from knotwork.plans.workspace import materialize, materialize_counted
from knotwork.schema import Attribute, EdgeType, VertexType
from knotwork.search.documents import with_documents

ENTITY = VertexType("Entity", (Attribute("documents", "bigint"),))
RELATIONSHIP = EdgeType(
    "Relationship",
    (Attribute("shared_docs", "bigint"),),
    ends=(("Entity", "Entity"),),
    directed=False,
)
MENTIONS = EdgeType("Mentions", ends=(("Document", "Entity"),))
PAIRS_PER_LANE = 250_000


@dataclass(frozen=True)
class EntityRules:
    """Thresholds for entity and relationship extraction.

    A term is a lowercased sequence of at least `min_letters` letters. It qualifies as an entity if it occurs in at
    least `min_documents` documents and in at most a `max_share` fraction of the corpus. Two entities are related if
    they co-occur within a passage in at least `min_shared` documents.
    """

    min_letters: int = 8
    min_documents: int = 3
    max_share: float = 0.05
    min_shared: int = 2


DEFAULT_RULES = EntityRules()


def with_entities(
    graph: PropertyGraph, documents: DataFrame, rules: EntityRules = DEFAULT_RULES
) -> PropertyGraph:
    """Add `(document_id, content)` rows, and derive the Entity, Relationship and Mentions types from them."""
    words_sql = rf"regexp_extract_all(passage, r'(?<!\p{{L}})\p{{L}}{{{rules.min_letters},}}+', 0)"
    terms_sql = f"array_distinct(transform({words_sql}, word -> lower(word)))"
    passages_sql = (
        rf"array_distinct(transform(split(content, '\n'), passage -> {terms_sql}))"
    )
    tokenized = documents.selectExpr("document_id", f"{passages_sql} AS passages")
    tokenized, num_documents = materialize_counted(tokenized)
    mentions = tokenized.selectExpr(
        "document_id", "explode(array_distinct(flatten(passages))) AS term"
    )
    max_documents = int(num_documents * Fraction(str(rules.max_share)))
    doc_frequencies = mentions.groupBy("term").agg(F.count("*").alias("documents"))
    entity_terms = materialize(
        doc_frequencies.where(
            f"documents BETWEEN {rules.min_documents} AND {max_documents}"
        )
    )
    entities = with_ordinal(entity_terms, ["term"], "entity")
    relationships = (
        _count_cooccurrences(tokenized, entities)
        .where(f"shared_docs >= {rules.min_shared}")
        .join(entities.selectExpr("entity AS first", "term AS from_id"), "first")
        .join(entities.selectExpr("entity AS second", "term AS to_id"), "second")
    )
    return (
        with_documents(graph, documents)
        .with_type(ENTITY, entities.selectExpr("term AS v_id", "documents"))
        .with_type(RELATIONSHIP, relationships.select(*RELATIONSHIP.columns))
        .with_type(
            MENTIONS,
            mentions.join(entities, "term").selectExpr(
                "document_id AS from_id", "term AS to_id"
            ),
        )
    )


def _count_cooccurrences(tokenized: DataFrame, entities: DataFrame) -> DataFrame:
    """Return `(first, second, shared_docs)` co-occurrence counts, keyed by entity ordinal.

    Documents with the same entities in the same passages are deduplicated before pair generation and weighted by
    their count. Documents with very long passages are salted: each is replicated across several `lane` values, and
    each replica handles a subset of the `first` entities.
    """
    document_signatures = (
        tokenized.selectExpr("document_id", "posexplode(passages) AS (passage, terms)")
        .selectExpr(
            "document_id",
            "passage",
            "explode(if(size(terms) > 1, terms, NULL)) AS term",
        )
        .join(entities, "term")
        .transform(partition_by, "document_id")
        .groupBy("document_id", "passage")
        .agg(F.expr("sort_array(collect_list(entity)) AS members"))
        .where("size(members) > 1")
        .groupBy("document_id")
        .agg(F.expr("sort_array(collect_set(members)) AS outline"))
        .groupBy("outline")
        .agg(F.min("document_id").alias("document_id"), F.count("*").alias("copies"))
    )
    pair_count_sql = (
        "aggregate(outline, 0D, (total, members) -> total + pow(size(members), 2) / 2)"
    )
    return (
        document_signatures.selectExpr(
            "*", f"ceil({pair_count_sql} / {PAIRS_PER_LANE}) AS lanes"
        )
        .selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        .transform(partition_by, "document_id", "lane")
        .selectExpr("* EXCEPT (outline)", "explode(outline) AS members")
        .selectExpr("*", "posexplode(members) AS (place, first)")
        .where("first % lanes = lane")
        .selectExpr(
            "document_id",
            "lane",
            "copies",
            "first",
            "explode(slice(members, place + 2, size(members))) AS second",
        )
        .distinct()
        .groupBy("first", "second")
        .agg(F.sum("copies").alias("shared_docs"))
    )
