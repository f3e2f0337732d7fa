"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.literals import create_literal_df
from tests.support import read_table_rows

Docs = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "12 345",
    "ÄÖÜ Straße İstanbul ΟΔΟΣ",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}wide\x85next\x1cfile",
    "nul\0inside \0 and\0\0",
    "😀 云杉市 e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a it's 'tis",
    "same line\r\nsame line\nsame line\r\n \n \nsame line",
    "#*$%&|<> a|b",
    "a " * 40,
    "é" * 700,
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words, grouped into sentences and lines."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_mixed_corpus(seed: int = 1) -> Docs:
    """Generate edge cases, exact and near duplicates, shared passages and one very long text, with random IDs."""
    rng = random.Random(seed)
    originals = [generate_prose(rng, rng.randint(1, 200)) for _ in range(60)]
    passage = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *originals,
        *(
            apply_random_edits(rng, text, rng.randrange(6))
            for text in originals[:30] * 2
        ),
        *(text.upper() for text in originals[:3]),
        *(
            f"{generate_prose(rng, rng.randrange(30))} {passage} {generate_prose(rng, rng.randrange(30))}"
            for _ in range(25)
        ),
        "\n".join([passage, generate_prose(rng, 100), passage]),
        generate_prose(rng, 30_000) + passage,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def create_documents_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, docs, "doc_id long, text string").repartition(3)


def read_documents(data_dir: str) -> Docs:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
