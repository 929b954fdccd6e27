import random

import pytest
from pyspark.sql import functions as F

from creelhouse.llm.language import identify_language, train_language_model
from creelhouse.llm.queries import IS_HELD_OUT, language_predictions
from tests.llm.corpora import get_executed_plan, random_text

LABELLED_SCHEMA = "doc_id LONG, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, random_text(rng, 200, "abcde"), "aa") for i in range(10)]
    rows += [(i, random_text(rng, 200, "vwxyz"), "zz") for i in range(10, 20)]
    rows += [
        (20, "abcdeabcde " * 3, "zz"),
        (21, None, "aa"),
        (None, "ab", "aa"),
        (22, "ωω", None),
    ]
    return train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def predict_languages(model, *texts):
    return model.predict(texts).field("lang_pred").to_pylist()


def test_known_word_takes_precedence_over_character_ngrams(model):
    assert predict_languages(model, "abcdeabcde", "ABCDEABCDE!", "edcbaedcba") == [
        "zz",
        "zz",
        "aa",
    ]


def test_unknown_words_back_off_to_character_unigrams(model):
    assert predict_languages(model, "qqxyzqq", "qxq", "qaq") == ["zz", "zz", "aa"]


def test_long_text_is_not_truncated(model):
    rng = random.Random(2)
    text = f"{random_text(rng, 60_000, 'abcde')} {random_text(rng, 90_000, 'vwxyz')}"
    assert predict_languages(model, text) == ["zz"]


def test_edge_case_rows(documents, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … ²"),
        (4, "xyz"),
        (4, "xyz"),
        (None, "abc"),
        (5, "ωω"),
    ]
    df = documents(rows).withColumns({"Score": F.lit("old"), "lang_pred": F.lit(1)})
    predictions_df = identify_language(df, model)
    predictions = predictions_df.collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "zz",
        "zz",
        "aa",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 0.5], abs=0.02
    )
    assert predictions_df.columns == [*documents([]).columns, "lang_pred", "score"]
    plan = get_executed_plan(predictions_df.where("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        spark.createDataFrame([(1, "la", "fr"), (2, "la", "es")], LABELLED_SCHEMA)
    )
    assert tied_model.predict(["la"]).to_pylist() == [{"lang_pred": "es", "score": 0.5}]


def test_model_size_respects_max_entries(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    assert 0 < len(train_language_model(labelled_df, 50, max_entries=3000).keys) <= 3000


def test_empty_input(spark, documents):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert predict_languages(model, "some text") == ["und"]
    assert identify_language(documents([]), model).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    predictions = sorted(language_predictions(spark, sample).collect())
    true_labels = dict(labelled_df.select("doc_id", "lang").collect())
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    relabelled_df = labelled_df.withColumn(
        "lang", F.expr(f"if({IS_HELD_OUT}, 'xx', lang)")
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(language_predictions(spark, str(tmp_path)).collect()) == predictions
