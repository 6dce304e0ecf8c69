"""Small test corpora. All texts are synthetic."""

import random

from knotwork.plans.frames import create_local_dataframe

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row record code count score length start piece spans found group hash root position".split()


def prose(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text)` with nulls, empty and very long texts, duplicate rows and ids, and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b"),
        (903, "One"),
        (904, "two words  ÉTÉ\x1c\x00 😀  \n"),
        (905, prose("repeated", 70)),
        (905, prose("repeated", 70)),
        (905, prose("same id", 70)),
        (None, prose("no id", 70)),
        (None, None),
        (2**63 - 1, prose("long", 70_000)),
        (-(2**63), "echo " * 3000),
    ]


def make_documents(spark, rows, add_conflicting_columns: bool = True):
    """Build a documents DataFrame from rows of up to four values, adding `CONFLICTING_COLUMNS` by default."""
    documents = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS
    )
    return documents.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )
