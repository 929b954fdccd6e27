"""Synthetic text generators and reference implementations for testing the operators."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASHING_COLUMNS = """row record word bits maybe copy label block bucket tile shard chunk part position
    leaf tokens turn draws salt slot page host lines vector digest weight count kept""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for replacement in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def count_shingles(text: str | None) -> Counter:
    tokens = (text or "").lower().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (left.total() + right.total() - overlap)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
