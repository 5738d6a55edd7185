"""Small synthetic corpora and brute-force reference implementations for testing the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = "row row_key copies copy size taken epoch shard kept node id layout page new_text a.b `c".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def doc(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    """Build a synthetic row for the ``documents`` table."""
    return (doc_id, text, None, source, len(text or ""))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<double>", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 3_000) -> str:
    """Generate synthetic sentences totalling ``num_words`` words, with a skewed word frequency distribution."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    words = [
        str(int(vocab_size ** rng.random()) * 7).translate(digits_to_letters)
        for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words)
        .rstrip(".")
        .capitalize()
        + "."
    )


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls, blanks, unusual characters, duplicate rows, duplicate IDs and a very long text."""
    return [
        doc(9001, None),
        doc(9002, ""),
        doc(9003, " \t\n\r\x0b\x0c "),
        doc(9004, "one", None),
        doc(
            9005,
            "Two WORDS\r\n\n\tÉcole İx é ́a no break 梦 😀 <|endoftext|> it's",
            "",
        ),
        doc(9006, generate_text(1, 30)),
        doc(9006, generate_text(1, 30)),
        doc(9006, generate_text(2, 30), "Ünï"),
        doc(None, generate_text(3, 40)),
        doc(None, generate_text(4, 40), None),
        (None, None, None, None, None),
        doc(
            -5,
            "\n".join(
                [
                    generate_text(5, 40_000),
                    *[generate_text(seed, 12) for seed in range(100, 400)],
                ]
            ),
        ),
    ]


def make_degenerate_vectors(dimension: int) -> list[tuple]:
    """Build rows whose vectors cannot be normalized: null, empty, zero, or with a null or non-finite element."""
    tail = [1.0] * (dimension - 1)
    vectors = [
        None,
        [],
        [0.0] * dimension,
        [None, *tail],
        [np.nan, *tail],
        [np.inf, *tail],
        [-np.inf, *tail],
    ]
    return [(100_000 + 50 * i, vector) for i, vector in enumerate(vectors)]


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}
