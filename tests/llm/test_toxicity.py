import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creelhouse.llm.queries import toxicity_scores
from creelhouse.llm.toxicity import score_toxicity, train_severity_model
from tests.llm.corpora import get_executed_plan, read_stored_rows, words

# Synthetic placeholders for toxic words, in increasing order of severity.
TOXIC_WORD_BY_GRADE = {0: "", 1: "ruzz", 2: "squrt", 5: "vrux"}
NON_TOXIC_WORDS = words(random.Random(0), 400)


def make_graded_texts(seed, count):
    rng = random.Random(seed)
    grades = rng.choices(list(TOXIC_WORD_BY_GRADE), [6, 2, 1, 1], k=count)
    texts = [
        " ".join(
            [
                *rng.choices(NON_TOXIC_WORDS, k=rng.randint(3, 90)),
                TOXIC_WORD_BY_GRADE[g],
            ]
        )
        for g in grades
    ]
    return texts, grades


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, grade INT")


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = make_graded_texts(1, 800)
    df = spark.createDataFrame(
        [*enumerate(texts), (800, None)], "doc_id LONG, text STRING"
    )
    labels = [*enumerate(grades), (800, 0), (800, 0), (0, None), (None, 1), (9999, 2)]
    return train_severity_model(df, make_labels_df(spark, labels))


def test_ordinal_model_predicts_grades_of_held_out_texts(model):
    texts, grades = make_graded_texts(2, 400)
    predictions = model.predict(texts)
    assert (
        model.grades.tolist() == list(TOXIC_WORD_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert np.mean(np.equal(predictions.field("grade"), grades)) > 0.98
    assert np.abs(np.subtract(predictions.field("severity"), grades)).mean() < 0.1


def test_flags_unseen_inflection_of_toxic_word(model):
    assert model.predict(["squrting"]).field("toxic").to_pylist() == [True]


def test_edge_case_rows(documents, model):
    long_text = " ".join(NON_TOXIC_WORDS * 400)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} VRUX!"),
        (None, "vrux"),
        (None, "vrux"),
    ]
    scored_df = score_toxicity(documents(rows).withColumn("toxic", F.lit("old")), model)
    assert [row.toxic for row in scored_df.collect()] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert scored_df.columns == [*documents([]).columns, "severity", "grade", "toxic"]
    assert "Exchange" not in get_executed_plan(scored_df)


@pytest.mark.parametrize(
    "labels, severity", [([], 0), ([(1, 3)], 3), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_labels_yield_baseline_severity(
    spark, documents, labels, severity
):
    df = documents([(1, "one"), (2, "two")])
    model = train_severity_model(df, make_labels_df(spark, labels))
    assert score_toxicity(df, model).first().severity == pytest.approx(
        severity, abs=0.01
    )
    assert score_toxicity(documents([]), model).collect() == []


def test_toxicity_scores_generalise_to_held_out_labels(spark, large_sample, tmp_path):
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    labels_df.where("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample}/documents.parquet")
    flagged_ids = {
        row.doc_id
        for row in toxicity_scores(spark, str(tmp_path)).collect()
        if row.toxic
    }
    labelled = read_stored_rows(large_sample, "labels", "doc_id", "toxic")
    held_out = [(doc_id, toxic) for doc_id, toxic in labelled if doc_id % 4 == 0]
    assert np.mean([doc_id in flagged_ids for doc_id, toxic in held_out if toxic]) > 0.9
    assert (
        np.mean([doc_id in flagged_ids for doc_id, toxic in held_out if not toxic])
        < 0.01
    )
