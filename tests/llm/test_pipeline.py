import random

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [
        random_text(rng, 100, "abcde" if i % 2 else "vwxyz") for i in range(60)
    ]
    rows = [
        (i, text, "en" if i % 2 else "fr", "src0", len(text))
        for i, text in enumerate(clean_texts)
    ]
    edge_cases = {
        100: None,
        101: "",
        102: "12 34",
        103: clean_texts[1].upper(),
        104: replace_random_words(rng, clean_texts[3], 1),
        105: random_text(rng, 100_000, "abcde"),
        None: random_text(rng, 9, "abcde"),
    }
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in edge_cases.items()
    ] + [rows[5]]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "'extra' AS score", "'extra' AS epoch", "'extra' AS domain")
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = docs_df.collect()

    ids = {
        name: sorted((r.doc_id for r in output), key=str)
        for name, output in results.items()
    }
    identified_ids = {*range(60), 103, 104, 105, None}
    assert ids["language_id"] == sorted([*identified_ids, 5], key=str)
    assert {row.lang for row in results["language_id"] if row.source is None} == {"en"}
    assert ids["exact_dedup"] == sorted(identified_ids - {1}, key=str)
    assert ids["near_dedup"] == sorted(identified_ids - {1, 104}, key=str)
    assert set(range(60)) - {1} <= set(ids["mixing"]) <= identified_ids - {1, 104, 105}
    assert ids["byte_bpe"] == ids["mixing"] and ids["mixing"].count(0) == 2


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_corpus_is_deduplicated_and_tokenized(spark, sample):
    texts = dict(read_stored_rows(sample, "documents", "doc_id", "text"))
    encoded = corpus_pipeline.run(spark, sample).collect()
    sampled_ids = {row.doc_id for row in encoded}
    assert (
        len(texts) / 3
        < len(sampled_ids)
        == len({texts[doc_id].lower() for doc_id in sampled_ids})
    )
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode()) for row in encoded
    )
