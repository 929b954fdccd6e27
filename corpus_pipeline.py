"""Corpus preprocessing pipeline: language filtering, deduplication, mixing and tokenization.

Run it as ``spark-submit corpus_pipeline.py FOLDER OUTPUT``, where ``FOLDER`` contains
``documents.parquet``. Every stage except the last preserves all input columns and returns an empty
DataFrame for empty input. Null text is treated as empty, text is never truncated, and rows with a
null id pass through both deduplication stages unchanged.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creelhouse.llm.batches import limit_arrow_batches
from creelhouse.llm.byte_bpe import encode_texts
from creelhouse.llm.exact_dedup import find_exact_duplicates
from creelhouse.llm.frames import filter_kept_documents
from creelhouse.llm.language import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from creelhouse.llm.mixing import mix_corpus, word_count
from creelhouse.llm.near_dedup import find_near_duplicates
from creelhouse.llm.queries import MIXTURE, domain, load_vocabulary, read_corpus_table
from creelhouse.session import open_session
from creelhouse.storage.scratch import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Below this threshold, the top language is clearly less likely than all others combined.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or a low language score, and set ``lang`` to the prediction.

    The model is trained on rows with a non-null ``lang``; if there are none, the result is empty.
    """
    limit_arrow_batches(spark)
    packed_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = identify_language(packed_df, train_language_model(docs))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    relabelled_row = F.col("row").withField("lang", F.col("lang_pred"))
    return (
        predictions_df.where(is_confident)
        .select(relabelled_row.alias("row"))
        .select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Identical rows are reduced to one.
    """
    limit_arrow_batches(spark)
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Identical rows are reduced to one, and all blank texts count as duplicates of each other.
    """
    limit_arrow_batches(spark)
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document sampled in two epochs appears twice.

    A null ``lang`` or ``source`` forms its own group, with the default weight for that level.
    """
    packed_df = docs.select(
        "doc_id", "text", domain(), "lang", "source", F.struct("*").alias("row")
    )
    return mix_corpus(packed_df, MIXTURE, word_count()).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of the decoded bytes."""
    limit_arrow_batches(spark)
    return encode_texts(docs, load_vocabulary(), decoded=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising the output of each."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(open_session(), args.folder).write.parquet(args.output)
