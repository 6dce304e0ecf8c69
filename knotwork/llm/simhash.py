"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from knotwork.algorithms.components import component_labels
from knotwork.llm.gray_index import CODES_PER_BLOCK, CODE_BITS, find_spanning_links
from knotwork.llm.texts import document_key, make_text_udf, to_utf8_bytes
from knotwork.plans.skew import join_aggregates_salted
from knotwork.plans.workspace import materialize
from knotwork.topology import Topology

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints match up to Hamming distance `max_distance`. `block_codes` affects task size, not results."""

    shingle_words: int = 3
    max_distance: int = 2
    block_codes: int = CODES_PER_BLOCK


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: a signed 64-bit integer of the bits set in more than half of its shingle hashes.

    A text shorter than `shingle_words` is treated as one shingle, and a text without words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        shifted = (
            words[offset : offset + SHINGLES_PER_BATCH]
            for offset in range(start, start + shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, CODE_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, key, first_key)` for each `(doc_id, text)` row.

    A group is a connected component of matching fingerprints. `component_id` is its smallest document id, and
    `first_key` is that document's `document_key`. Fingerprints are deduplicated before the search.

    Texts are not truncated. Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows
    each get a result. `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input gives an empty result.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            fingerprint(text, config.shingle_words) for text in to_utf8_bytes(texts)
        ]

    code = make_text_udf(compute_fingerprints, "bigint")("text")
    doc_codes = materialize(
        documents.select(document_key().alias("key"), code.alias("code"))
    )
    unique_codes = materialize(
        doc_codes.groupBy("code").agg(
            F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
                "first"
            )
        )
    )
    edges = materialize(
        find_spanning_links(
            unique_codes.select("code"), config.max_distance, config.block_codes
        )
    )
    graph = Topology(
        edges.selectExpr("explode(array(src, dst)) AS id").distinct(), edges
    )
    labelled = materialize(
        unique_codes.join(component_labels(graph).toDF("code", "label"), "code")
    )
    canonical_docs = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    canonical_by_code = join_aggregates_salted(
        labelled, canonical_docs, "label", "code"
    ).select("code", "leader")
    groups = unique_codes.join(canonical_by_code, "code", "left").selectExpr(
        "code", "coalesce(leader, first).key AS first_key"
    )
    return join_aggregates_salted(doc_codes, groups, "code", "key").selectExpr(
        "key.doc_id",
        "code AS fingerprint",
        "first_key.doc_id AS component_id",
        "key",
        "first_key",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id, with all its columns."""
    canonical_keys = materialize(
        find_near_duplicate_groups(documents, config)
        .where("key = first_key")
        .select("key")
    )
    # Spark drops duplicate rows within each task before the shuffle. If both join keys have exactly the same type,
    # the join reuses that shuffle.
    rows = documents.select(
        document_key().cast(canonical_keys.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = rows.withColumn("position", row_number).where("position = 1")
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")
