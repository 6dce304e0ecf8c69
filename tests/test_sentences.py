"""Test sentence chunking against a pure Python reference implementation."""

import random
import re

import pytest
from knotwork.plans.frames import create_local_dataframe
from knotwork.search.sentences import chunk_by_sentences
from tests.support import group_by_key, collect_rows


def reference_chunks(doc_id, text: str | None, size: int, overlap: int):
    whitespace_runs = re.finditer(r"[ \t\r\n]+", text := text or "")
    ends = [
        run.end()
        for run in whitespace_runs
        if "\n" in run[0] or text[: run.start()].endswith((".", "!", "?"))
    ]
    spans = zip([0, *ends], [*ends, len(text)], strict=True)
    offsets = [
        *(offset for start, end in spans for offset in range(start, end, size)),
        len(text),
    ]
    first = end = chunk_no = 0
    while offsets[end] < len(text):
        end = max(
            i
            for i in range(first, min(first + size + 1, len(offsets)))
            if offsets[i] - offsets[first] <= size
        )
        yield doc_id, chunk_no, offsets[first], end - first, text[
            offsets[first] : offsets[end]
        ]
        first, chunk_no = max(end - overlap, first), chunk_no + 1
        while end + 1 < len(offsets) and offsets[end + 1] - offsets[first] > size:
            first += 1


@pytest.mark.parametrize(("size", "overlap"), [(1, 1), (12, 0), (30, 1), (30, 3)])
def test_chunks_match_reference_and_reconstruct_source_text(spark, size, overlap):
    rng = random.Random(size)
    fragments = ["a", "bcd", "é😀", "x" * 40, *".!?。  \t\r\n\v"]
    texts = [
        None,
        "",
        "\n",
        " . ",
        "no end",
        "e.g. 3.5 x\x85",
        "y" * 60,
        "long one. " * 300,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(150)]
    documents_df = create_local_dataframe(
        spark, list(enumerate(texts)), "document_id bigint, content string"
    )
    chunks_df = chunk_by_sentences(documents_df, size, overlap)
    actual = sorted(
        collect_rows(
            chunks_df.select(
                "document_id", "chunk_no", "start_at", "sentences", "content"
            )
        )
    )
    assert actual == [
        chunk
        for n, text in enumerate(texts)
        for chunk in reference_chunks(n, text, size, overlap)
    ]
    for doc_id, doc_chunks in group_by_key((row[0], row) for row in actual).items():
        reconstructed = ""
        for _, _, start, _, content in doc_chunks:
            reconstructed = reconstructed[:start] + content
        assert reconstructed == texts[doc_id]
