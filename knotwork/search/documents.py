"""Ingest documents as a graph of Document vertices, overlapping chunks and the edges between them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.text import overlapping_chunks
from knotwork.graph import PropertyGraph
from knotwork.plans.frames import repartition_small_input
from knotwork.plans.workspace import materialize
from knotwork.schema import Attribute, EdgeType, VertexType

CHUNK = VertexType(
    "DocumentChunk",
    (
        Attribute("chunk_no", "int"),
        Attribute("start_at", "bigint"),
        Attribute("content", "string"),
    ),
)
HAS_CHUNK = EdgeType("HasChunk", ends=(("Document", "DocumentChunk"),))
READ_OPTIONS = {"csv": {"header": "true", "multiLine": "true", "escape": '"'}}

Chunker = Callable[[DataFrame, int, int], DataFrame]


def document_type(id_type: str) -> VertexType:
    return VertexType("Document", (Attribute("content", "string"),), id_type=id_type)


def read_documents(
    spark: SparkSession,
    path: str,
    file_format: str,
    id_field: str,
    content_field: str,
    id_type: str = "string",
) -> DataFrame:
    """Read `(document_id, content)` rows from any file format that Spark supports, such as Parquet, JSON or CSV."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS.get(file_format, {}))
    if file_format != "csv":
        reader = reader.schema(f"`{id_field}` {id_type}, `{content_field}` string")
    documents_df = reader.load(path).selectExpr(
        f"CAST(`{id_field}` AS {id_type}) AS document_id",
        f"`{content_field}` AS content",
    )
    return repartition_small_input(documents_df.where("document_id IS NOT NULL"))


def cut_into_chunks(documents: DataFrame, size: int, overlap: int) -> DataFrame:
    """Explode each document's `content` into overlapping chunks, adding `chunk_no`, `chunk_id` and `start_at`."""
    chunks_sql = f"posexplode({overlapping_chunks('content', size, overlap)}) AS (chunk_no, content)"
    return documents.selectExpr("* EXCEPT (content)", chunks_sql).selectExpr(
        "*",
        "concat(document_id, '_chunk_', chunk_no) AS chunk_id",
        f"chunk_no * {size - overlap}L AS start_at",
    )


def with_documents(graph: PropertyGraph, documents: DataFrame) -> PropertyGraph:
    """Upsert `(document_id, content)` rows as Document vertices. The ids must be distinct."""
    return _replace_document_rows(
        graph,
        document_type(dict(documents.dtypes)["document_id"]),
        documents.toDF("v_id", "content"),
        "v_id",
        documents,
    )


def ingest_documents(
    graph: PropertyGraph,
    documents: DataFrame,
    size: int = 1000,
    overlap: int = 100,
    chunker: Chunker = cut_into_chunks,
) -> PropertyGraph:
    """Upsert documents and the chunks produced by `chunker`. Re-ingesting a document replaces its existing chunks."""
    chunks_df = materialize(
        chunker(documents, size, overlap).withColumnRenamed("chunk_id", "v_id")
    )
    graph = _replace_document_rows(
        with_documents(graph, documents), CHUNK, chunks_df, "document_id", documents
    )
    graph = graph.with_columns(CHUNK.name, graph.tables[CHUNK.name])
    return _replace_document_rows(
        graph,
        HAS_CHUNK,
        chunks_df.selectExpr("document_id AS from_id", "v_id AS to_id"),
        "from_id",
        documents,
    )


def _replace_document_rows(
    graph: PropertyGraph,
    element: VertexType | EdgeType,
    new_df: DataFrame,
    join_key: str,
    documents: DataFrame,
) -> PropertyGraph:
    """Delete a type's rows whose `join_key` column matches an id in `documents`, then insert `new_df`."""
    if element.name not in graph.schema.type_names:
        return graph.with_type(element, new_df)
    unchanged_df = graph.table(element.name).join(
        documents.select("document_id").toDF(join_key), join_key, "left_anti"
    )
    return graph.with_tables(
        {element.name: unchanged_df.unionByName(new_df, allowMissingColumns=True)}
    )
