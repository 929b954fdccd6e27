"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams over words and
punctuation runs. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.llm.arrays import GOLDEN_GAMMA, mix64
from creelhouse.llm.batches import apply_text_udf, split_batches, to_string_list
from creelhouse.llm.frames import with_position
from creelhouse.llm.words import Words, words_and_punctuation
from creelhouse.parallel import run_concurrently
from creelhouse.storage.scratch import ScratchSpace


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weights(self, texts: Sequence[str]) -> pa.Array:
        text_indices, buckets = _hash_ngrams(texts, len(self.log_ratios))
        return pa.array(
            np.bincount(text_indices, self.log_ratios[buckets], len(texts)),
            pa.float64(),
        )


def fit_importance_model(
    raw_df: DataFrame,
    target_df: DataFrame,
    buckets: int = 1 << 18,
    smoothing: float = 30.0,
) -> ImportanceModel:
    """Fit the model on n-gram counts from the full ``text`` of both DataFrames.

    Only the per-bucket totals are collected to the driver. Each bucket's target count is divided by
    the count expected at its raw frequency, with ``smoothing`` added to both so that rare n-grams
    are treated as neutral. If either corpus has no words, all n-grams are neutral.
    """
    count_ngrams = partial(_count_ngrams, buckets=buckets)
    raw_counts, target_counts = run_concurrently(
        raw_df.sparkSession, count_ngrams, [raw_df, target_df]
    )
    expected = (
        raw_counts * target_counts.sum() / raw_counts.sum()
        if raw_counts.any()
        else target_counts
    )
    return ImportanceModel(np.log((target_counts + smoothing) / (expected + smoothing)))


def resample(
    documents: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``draw`` (1-based sample rank) and ``kept`` for each row.

    The top ``round(share * rows)`` rows are marked as kept; filter on ``draw`` for any other sample
    size. The noise depends only on ``seed`` and ``doc_id``, so task retries are deterministic. Null
    or empty text has log weight 0. Duplicate rows tie and get consecutive ranks, rows with a null
    id share one noise value, and other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    scratch = ScratchSpace(documents.sparkSession, "resampling")
    weighted_df, metrics = scratch.save_measuring(
        documents.select(
            "doc_id", apply_text_udf(model.log_weights, "DOUBLE").alias("log_weight")
        ),
        documents="count(*)",
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id), 12) + 0.5D) / pow(2, 52)"
    )
    sort_key = F.expr(f"log_weight - ln(-ln({uniform_expr}))")
    return with_position(weighted_df, scratch, sort_key.desc(), "doc_id").selectExpr(
        "doc_id",
        "log_weight",
        "position + 1 AS draw",
        f"position < {round(share * metrics['documents'])} AS kept",
    )


def _hash_ngrams(texts: Sequence[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    words = Words(texts, words_and_punctuation)
    unigrams = words.hashes()
    same_text = words.owners[1:] == words.owners[:-1]
    hashes = np.append(
        unigrams, mix64(unigrams[:-1] * GOLDEN_GAMMA + unigrams[1:])[same_text]
    )
    bucket_ids = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.append(words.owners, words.owners[1:][same_text]), bucket_ids.view(
        np.int64
    )


def _count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                counts, _hash_ngrams(to_string_list(batch["text"]), buckets)[1], 1
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    totals = (
        documents.selectExpr("string(text) AS text")
        .mapInArrow(count_partition, "bucket BIGINT, times BIGINT")
        .groupBy("bucket")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["times"].to_numpy()
    return counts
