"""Run the corpus operators with production settings on a folder of ``NAME.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creelhouse.llm.batches import limit_arrow_batches
from creelhouse.llm.byte_bpe import Vocabulary, encode_texts
from creelhouse.llm.exact_dedup import find_exact_duplicates
from creelhouse.llm.frames import sample_labelled_texts
from creelhouse.llm.grid_join import find_similar_vectors
from creelhouse.llm.importance import fit_importance_model, resample
from creelhouse.llm.language import identify_language, train_language_model
from creelhouse.llm.mixing import MixtureLevel, MixtureConfig, mix_corpus, word_count
from creelhouse.llm.near_dedup import find_near_duplicates
from creelhouse.llm.page_differencing import extract_main_text
from creelhouse.llm.repeated_spans import remove_repeats
from creelhouse.llm.toxicity import score_toxicity, train_severity_model

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"

# Curated sources by domain. All other sources are treated as web text.
DOMAINS = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8", "src9"),
}
MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel("domain", {"web": 0.5, "news": 0.3, "reference": 0.2}),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05
        ),
        MixtureLevel("source"),
    ),
    share=0.7,
    max_epochs=2,
)

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT
        doc_id,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS text
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with a five-word shingle similarity of at least 0.8."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    documents = read_corpus_table(spark, folder, "documents")
    model = train_language_model(documents.where(f"NOT ({IS_HELD_OUT})"))
    return identify_language(documents, model).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents according to ``MIXTURE``, with one row per sampled document and epoch."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        domain(),
        "lang",
        "source",
        F.coalesce(word_count(), F.lit(0)).alias("n_tokens"),
    )
    return mix_corpus(documents, MIXTURE, F.col("n_tokens"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected toxicity severity on the scale of ``labels.toxic``."""
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    scored_df = score_toxicity(documents, train_severity_model(documents, labels))
    return scored_df.select("doc_id", "severity", "grade", "toxic")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal statistics for spans of 50+ bytes seen in an earlier document."""
    return remove_repeats(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and connected component at a cosine similarity of at least 0.9."""
    return find_similar_vectors(read_corpus_table(spark, folder, "embeddings"))


def quality_sample(
    spark: SparkSession, folder: str, max_examples: int = 500_000
) -> DataFrame:
    """Apply importance resampling with the documents labelled as high quality as the target.

    The raw model is fitted on all documents, and the target model on at most ``max_examples``
    high-quality ones. The sampling fraction is the high-quality fraction of labelled documents.
    """
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels")
    high_quality_df = labels.where("quality = 1").select("doc_id").distinct()
    target_df = sample_labelled_texts(documents, high_quality_df, max_examples)
    fraction = labels.selectExpr("coalesce(avg(int(quality = 1)), 1D)").first()[0]
    return resample(documents, fit_importance_model(documents, target_df), fraction)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and ID and byte digests."""
    documents = read_corpus_table(spark, folder, "documents")
    return encode_texts(documents, load_vocabulary(), decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def domain() -> Column:
    """Return a column that maps ``source`` to its domain, defaulting to ``web``."""
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    )
    return F.coalesce(*cases, F.lit("web")).alias("domain")


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
