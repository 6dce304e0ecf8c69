"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All stages but
the last preserve their input columns, regardless of column names. Texts are processed in full, null text is treated
as an empty string, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.llm.classifier import filter_by_score
from knotwork.llm.decontamination import drop_contaminated
from knotwork.llm.jobs import quality_model
from knotwork.llm.packing import split_into_pieces, pack_pieces
from knotwork.llm.secret_scan import redact_secrets
from knotwork.llm.simhash import drop_near_duplicates
from knotwork.llm.tables import read_table, table_path
from knotwork.llm.tokens import TokenEncoder
from knotwork.plans.workspace import resolve_output_folder, scratch_scope

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents.

    The threshold is inclusive, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    model = quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_score(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. All rows are preserved, including duplicates."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position, for `packing.assemble_sequences` to join.

    Duplicate rows are packed separately. An empty text yields a chunk containing only the end-of-text token.
    """
    return pack_pieces(
        split_into_pieces(docs, TokenEncoder()).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to a Parquet table named after the stage.

    Pass the `output_dir` of an interrupted run to resume it, skipping completed stages. A directory that was
    created from different inputs is rejected.
    """
    output_path = resolve_output_folder(spark, output_dir, "corpus")
    if output_dir:
        fingerprints = {
            name: files.fingerprint(spark, table_path(sf_dir, name))
            for name in INPUT_TABLES
        }
        files.write_or_verify_manifest(
            spark, f"{output_path}/inputs.json", fingerprints
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{output_path}/{name}"):
            with scratch_scope():
                files.publish_folder(
                    spark,
                    f"{output_path}/{name}",
                    stage(spark, docs, sf_dir).write.parquet,
                )
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
