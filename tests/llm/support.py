"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_df

# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "hash",
        "text_hash",
        "start",
        "end",
        "node",
        "parent",
        "root",
        "copies",
        "bands",
    ),
    *(
        "n",
        "good",
        "logit",
        "identity",
        "budget",
        "range",
        "level_0",
        "numbers",
        "target",
    ),
    *("vector", "width", "_right_node", "_right_url", "a.b"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, some of which contain multibyte characters."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß語"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of the text with `n_edits` words replaced."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict of values (or tuples) keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values = {key: tuple(rest) if len(rest) > 1 else rest[0] for key, *rest in rows}
    assert len(values) == len(rows)
    return values


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each id to (degree, root, is_root), where root is the smallest id in its component."""
    neighbours: dict[int, set[int]] = {node: set() for node in sorted(ids)}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots: dict[int, int] = {}
    for root in neighbours:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return {
        node: (len(adj), roots[node], roots[node] == node)
        for node, adj in neighbours.items()
    }


def run_with_conflicting_columns(
    operator: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    added_columns: Sequence[str],
) -> DataFrame:
    """Run an operator with conflicting input columns and check they are preserved or replaced."""
    result = operator(
        df.withColumns(
            dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *added_columns], F.lit("mine"))
        )
    )
    assert sorted(result.columns) == sorted(
        {*df.columns, *CONFLICTING_COLUMN_NAMES, *added_columns}
    )
    table = result.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMN_NAMES
    )
    return df.sparkSession.createDataFrame(table.select([*df.columns, *added_columns]))
