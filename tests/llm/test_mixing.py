import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from creelhouse.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_corpus,
    word_count,
)
from creelhouse.llm.queries import MIXTURE, source_mixture
from tests.llm.corpora import get_executed_plan, read_stored_rows, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id LONG, domain STRING, source STRING, size LONG"
LEVELS = (
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("source", {"a": 3}),
)
SAMPLE_DOCUMENTS = [
    (1, "web", "a", 1000),
    (2, "web", "b", 1000),
    (3, "books", "a", 30),
    (4, "books", "b", 200),
    (5, "spam", "a", 5000),
]


@pytest.mark.parametrize(
    "tokens, max_epochs, expected",
    [
        (80, 1, [30, 10, 30, 10, 0]),
        # books/a is exhausted, so its entire shortfall is reallocated to its sibling, books/b.
        (400, 1, [150, 50, 30, 170, 0]),
        # The web domain exceeds its 50% share only once all books sources are exhausted.
        (1030, 1, [600, 200, 30, 200, 0]),
        (400, 2, [150, 50, 60, 140, 0]),
        (9999, 1, [1000, 1000, 30, 200, 0]),
    ],
)
def test_budget_shortfall_is_reallocated_to_siblings_first(
    spark, tokens, max_epochs, expected
):
    config = MixtureConfig(LEVELS, tokens=tokens, max_epochs=max_epochs)
    budgets_df = compute_leaf_budgets(
        spark.createDataFrame(SAMPLE_DOCUMENTS, DOCUMENT_SCHEMA), config, F.col("size")
    )
    actual = {tuple(row.leaf): row.budget for row in budgets_df.collect()}
    assert [
        actual[domain, source] for _, domain, source, _ in SAMPLE_DOCUMENTS
    ] == expected


@pytest.mark.parametrize("seed, broadcast_bytes", [(1, "10m"), (2, "-1")])
def test_each_leaf_samples_full_epochs_then_a_partial_epoch(
    spark, configure, seed, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(seed)
    leaves = [("web", "a")] * 30 + [
        ("web", "b"),
        ("books", "a"),
        ("books", None),
        (None, "b"),
    ] * 2
    rows = [
        (i, *rng.choice(leaves), rng.choice([0, 1, 5, 40, 300])) for i in range(6000)
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    config = MixtureConfig(LEVELS, share=0.6, max_epochs=3, seed=seed)
    budget_rows = compute_leaf_budgets(df, config, F.col("size")).collect()
    budgets = {tuple(row.leaf): row.budget for row in budget_rows}

    rows_by_leaf, expected = defaultdict(list), []
    sort_keys = F.array(
        *(F.expr(f"xxhash64({seed}L, {epoch}, doc_id)") for epoch in range(4))
    )
    for row in df.withColumn("lots", sort_keys).collect():
        rows_by_leaf[row.domain, row.source].append(row)
    for leaf, leaf_rows in rows_by_leaf.items():
        candidates = sorted(
            (e, row.lots[e], row.doc_id, row["size"])
            for e in range(4)
            for row in leaf_rows
        )
        budget_epochs = budgets[leaf] / sum(row["size"] for row in leaf_rows)
        for (epoch, _, doc_id, _), running_total in zip(
            candidates, accumulate(entry[3] for entry in candidates)
        ):
            if running_total <= budgets[leaf] and epoch < budget_epochs:
                expected.append((doc_id, epoch))

    mixed_df = mix_corpus(
        with_clashing_columns(df).repartition(5), config, F.col("size")
    )
    assert sorted(map(tuple, mixed_df.select("doc_id", "epoch").collect())) == sorted(
        expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "word " * 300_000, "a"),
        (None, "no id", None),
    ]
    rows += [(4, "twice", "b"), (4, "twice", "b"), (5, " ", "blank")]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    df = df.withColumns(
        {"epoch": F.lit("old"), "a.b": F.create_map(F.lit(1), F.lit(2))}
    )
    mixed_df = mix_corpus(
        df, MixtureConfig([MixtureLevel("source")], share=2, max_epochs=2), word_count()
    )
    assert mixed_df.columns == ["doc_id", "text", "source", "a.b", "epoch"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 2,
        2: 2,
        3: 2,
        None: 2,
        4: 4,
    }


def test_empty_input(spark):
    assert mix_corpus(
        spark.createDataFrame([], DOCUMENT_SCHEMA), MixtureConfig(LEVELS), F.col("size")
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="lang"):
        MixtureLevel("lang", {"en": -1})


def test_sample_corpus_meets_domain_weights_without_python_udfs(spark, sample):
    mixed_df = source_mixture(spark, sample)
    total_words = sum(
        len(text.split()) for (text,) in read_stored_rows(sample, "documents", "text")
    )
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    for domain, weight in MIXTURE.levels[0].weights.items():
        assert (
            0.7 < tokens_by_domain[domain] / (total_words * MIXTURE.share * weight) <= 1
        )
    assert not any(
        name in get_executed_plan(mixed_df) for name in ("Python", "Arrow", "Pandas")
    )
