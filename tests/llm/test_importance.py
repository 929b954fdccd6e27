import math
from collections import Counter

import numpy as np
import pytest

from creelhouse.llm.importance import fit_importance_model, resample
from creelhouse.llm.queries import quality_sample
from tests.llm.corpora import read_stored_rows


@pytest.fixture
def model(documents):
    """Fit a model that gives "good" three times the sampling weight of "poor"."""
    raw = ["good", "poor"] * 4
    target = ["good"] * 3 + ["poor"]
    return fit_importance_model(
        documents(enumerate(raw)), documents(enumerate(target)), smoothing=1e-9
    )


def test_importance_weight_equals_likelihood_ratio(model):
    weights = model.log_weights(
        ["good", "Poor", "good good poor", "unseen"]
    ).to_pylist()
    assert weights == pytest.approx(
        [math.log(ratio) for ratio in (1.5, 0.5, 1.5 * 1.5 * 0.5, 1)]
    )


def test_resample_follows_weights_regardless_of_partitioning(documents, model):
    df = documents(enumerate(["good", "poor"] * 10_000))
    resampled = sorted(resample(df, model, 0.05, seed=1).collect())
    selected_counts = Counter(row.doc_id % 2 for row in resampled if row.kept)
    assert selected_counts.total() == 1000 and selected_counts[0] == pytest.approx(
        746, abs=45
    )
    assert sorted(row.draw for row in resampled) == list(range(1, 20_001))
    assert (
        sorted(resample(df.repartition(7), model, 0.05, seed=1).collect()) == resampled
    )
    assert sorted(resample(df, model, 0.05, seed=2).collect()) != resampled


def test_edge_case_rows(documents, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "good " * 300_000),
        (4, "poor " * 99),
        (4, "poor " * 99),
    ]
    actual = (
        resample(documents([*rows, (None, "")]), model, 0.8).orderBy("draw").collect()
    )
    assert [row.kept for row in actual] == [True] * 5 + [False]
    assert [row.doc_id for row in (actual[0], *actual[-2:])] == [3, 4, 4]
    weights = [row.log_weight for row in actual[:4]]
    assert weights == pytest.approx([300_000 * math.log(1.5), 0, 0, 0])


def test_empty_input(documents):
    empty_df = documents([])
    assert not fit_importance_model(documents([(1, "text")]), empty_df).log_ratios.any()
    assert (
        resample(empty_df, fit_importance_model(empty_df, empty_df), 0.5).collect()
        == []
    )


def test_quality_sample_generalises_to_held_out_labels(spark, large_sample, tmp_path):
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    labels_df.where("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample}/documents.parquet")
    selected_ids = {
        row.doc_id for row in quality_sample(spark, str(tmp_path)).collect() if row.kept
    }
    labelled = read_stored_rows(large_sample, "labels", "doc_id", "quality")
    held_out = [(doc_id, quality) for doc_id, quality in labelled if doc_id % 4 == 0]
    assert (
        np.mean([doc_id in selected_ids for doc_id, quality in held_out if quality])
        > 0.95
    )
    assert (
        np.mean([doc_id in selected_ids for doc_id, quality in held_out if not quality])
        < 0.3
    )
