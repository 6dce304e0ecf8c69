"""Sentence-based chunking. Text stays in the JVM, and only sentence lengths are sent to Python for packing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.text import overlapping_chunks

# A sentence ends after whitespace that follows terminal punctuation or contains a newline, or at the end of the text.
SENTENCE_PATTERN = r"(?s)\G(?=.).*?(?:[.!?][ \t\r\n]++|\n[ \t\r\n]*+|\z)"
CHUNKS_TYPE = "array<struct<first_sentence: int, sentences: int, start_at: bigint>>"


def split_sentences(text: str, max_length: int) -> str:
    """Return SQL that losslessly splits text into sentences, subdividing any longer than `max_length` code points."""
    parts_sql = f"if(length(sentence) > {max_length}, {overlapping_chunks('sentence', max_length, 0)}, array(sentence))"
    return f"flatten(transform(regexp_extract_all({text}, r'{SENTENCE_PATTERN}', 0), sentence -> {parts_sql}))"


def chunk_by_sentences(documents: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split each document's `content` into chunk rows with `chunk_no`, `chunk_id`, `start_at` and a `sentences` count.

    Each chunk contains as many sentences as fit in `size` code points. Consecutive chunks overlap by `overlap`
    sentences, or fewer if needed to fit a new sentence. Nothing is trimmed, so the text can be reconstructed.
    """
    if size < 1 or overlap < 0:
        raise ValueError(
            "Chunks need a positive size, and an overlap of no or more sentences."
        )

    def pack_batch(lengths: pa.Array) -> pa.Array:
        return _pack_sentences(lengths, size, overlap)

    sentences = documents.where("content <> ''").withColumn(
        "content", F.expr(split_sentences("content", size))
    )
    chunk_bounds = F.arrow_udf(pack_batch, CHUNKS_TYPE)(
        F.transform("content", lambda sentence: F.length(sentence))
    )
    chunks_sql = """transform(_chunks, (chunk, chunk_no) -> struct(
        chunk_no, chunk.start_at, chunk.sentences,
        array_join(slice(content, chunk.first_sentence + 1, chunk.sentences), '')))"""
    return (
        sentences.withColumn("_chunks", chunk_bounds)
        .selectExpr(
            "* EXCEPT (content, _chunks)",
            f"inline({chunks_sql}) AS (chunk_no, start_at, sentences, content)",
        )
        .selectExpr("*", "concat(document_id, '_chunk_', chunk_no) AS chunk_id")
    )


def _pack_sentences(lengths: pa.ListArray, size: int, overlap: int) -> pa.Array:
    """Compute chunk boundaries from each text's sentence lengths.

    For every candidate start sentence, precompute where its chunk ends and the next one starts, then follow these
    links for all texts at once.
    """
    text_offsets = lengths.offsets.to_numpy() - lengths.offsets[0].as_py()
    char_offsets = np.append(0, np.cumsum(lengths.flatten().to_numpy(), dtype=np.int64))
    text_starts, text_ends = (
        np.repeat(bound, np.diff(text_offsets))
        for bound in (text_offsets[:-1], text_offsets[1:])
    )
    ends = np.minimum(
        np.searchsorted(char_offsets, char_offsets[:-1] + size, "right") - 1, text_ends
    )
    min_next_starts = np.searchsorted(
        char_offsets, char_offsets[np.minimum(ends + 1, text_ends)] - size
    )
    next_starts = np.maximum(ends - overlap, min_next_starts)
    is_start = np.zeros(len(ends), bool)
    starts = text_offsets[:-1][np.diff(text_offsets) > 0]
    while len(starts):
        is_start[starts] = True
        starts = next_starts[starts[ends[starts] < text_ends[starts]]]
    starts = np.flatnonzero(is_start)
    fields = {
        "first_sentence": np.int32(starts - text_starts[starts]),
        "sentences": np.int32(ends[starts] - starts),
        "start_at": char_offsets[starts] - char_offsets[text_starts[starts]],
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets), pa.record_batch(fields).to_struct_array()
    )
