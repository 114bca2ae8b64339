"""Small test corpora and reference implementations for checking the operators. All text is synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "count",
    "hash",
    "size",
    "group",
    "kept",
    "label",
    "rank",
    "rate",
    "salt",
    "a.b",
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples in column order. Missing trailing values are null."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a documents DataFrame, adding ``CONFLICTING_COLUMNS`` and ``extra_cols`` with their names as values."""
    return spark.createDataFrame(make_documents_table(rows)).withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def random_words(seed: Hashable, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(seed: Hashable, count: int) -> str:
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, seed: Hashable, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), count),
        random_words((seed, "new"), count),
    ):
        words[index] = word
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def are_similar(left: frozenset, right: frozenset) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()
