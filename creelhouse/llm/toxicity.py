"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets a linear score from its word and stem features. The probability that its grade
exceeds the k-th grade is the logistic function of that score minus the k-th ordered threshold, so
all grades share the weights. Term frequencies are log-scaled and not normalised by length, and an
L1 penalty keeps the weights sparse: one insult in a long text counts in full, and harmless words
do not accumulate. The penalty is adaptive (Zou, 2006): features strongly associated with higher
grades are penalised less, which helps most when labels are scarce.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.functions.sql import exprs
from creelhouse.llm.arrays import (
    distinct,
    lookup_sorted,
    lengths_to_parent_indices,
    find_runs,
)
from creelhouse.llm.batches import (
    to_list_array,
    apply_text_udf,
    split_batches,
    to_string_list,
)
from creelhouse.llm.frames import sample_labelled_texts, with_struct_fields
from creelhouse.llm.words import Words, letters_and_digits
from creelhouse.storage.scratch import ScratchSpace

MAX_GRADES = 32
# Prefixes of these lengths are features alongside the full word, so inflections share weights.
STEM_LENGTHS = (4, 5, 6)
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_COUNT_BATCH_BYTES = 1 << 21


class _CountMatrix(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    times: np.ndarray

    def values(self) -> np.ndarray:
        return np.log2(1 + self.times)


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, the thresholds between them, and a weight per sorted feature hash."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        counts = _vectorise_texts(texts, self.features)
        scores = np.bincount(
            counts.rows, self.weights[counts.columns] * counts.values(), len(texts)
        )
        exceedance_probs = _logistic(scores[:, None] - self.thresholds)
        median_index = (exceedance_probs > 0.5).sum(1)
        severity = self.grades[0] + exceedance_probs @ np.diff(self.grades)
        return pa.StructArray.from_arrays(
            [severity, self.grades[median_index], median_index > 0],
            ["severity", "grade", "toxic"],
        )


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 2_048,
    penalty: float = 5.0,
) -> SeverityModel:
    """Train a model on the ``documents`` that have an integer ``grade`` in ``labels``.

    At most ``max_examples`` labels are sampled by a hash of ``doc_id``; duplicate examples and null
    grades are dropped. Spark selects the ``max_features`` features most strongly associated with
    higher grades, so the two limits bound the size of the matrix fitted on the driver.
    Each weight's L1 penalty is ``penalty`` divided by the squared z-score of that association.
    With a single distinct grade the model always predicts it, and with no labels it predicts 0.
    """
    valid_labels = labels.selectExpr("doc_id", "bigint(grade) AS grade").dropna()
    sample = sample_labelled_texts(documents, valid_labels, max_examples).select(
        "text", "grade"
    )
    with ScratchSpace(documents.sparkSession, "severity") as scratch:
        examples, metrics = scratch.save_measuring(
            sample.distinct(), grades="collect_set(grade)", mean="avg(grade)"
        )
        grades = np.array(sorted(metrics["grades"]) or [0], np.int64)
        if len(grades) > MAX_GRADES:
            raise ValueError(f"grade has more than {MAX_GRADES} different values")
        if len(grades) == 1:
            return SeverityModel(
                grades, np.empty(0), np.empty(0, np.int64), np.empty(0)
            )
        features = _select_features(examples, metrics["mean"], max_features)
        counts, targets = _build_design_matrix(examples, features)
    penalties = penalty / _compute_squared_z_scores(counts, targets)
    weights, thresholds = _fit(counts, grades.searchsorted(targets), penalties)
    return SeverityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected ``severity``, the median ``grade`` and a ``toxic`` flag without a shuffle.

    ``toxic`` is true when the grade is above the lowest. Texts are scored in full; a null or empty
    text has no features and scores like any harmless text. Duplicate rows are preserved, and
    existing columns with the same names are overwritten.
    """
    prediction = apply_text_udf(
        model.predict, "severity DOUBLE, grade BIGINT, toxic BOOLEAN"
    )
    return with_struct_fields(documents, prediction, "severity", "grade", "toxic")


def _extract_word_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of feature hashes per distinct word, and each token's row and text indices."""
    words = Words(texts, letters_and_digits)
    unique_indices, inverse = distinct(words.hashes())
    starts = words.starts[unique_indices]
    ends = words.ends[unique_indices] + 1
    # The trailing space distinguishes words from stems; a word shorter than a stem hashes as itself.
    span_ends = [ends, *(np.minimum(starts + length, ends) for length in STEM_LENGTHS)]
    hashes = np.column_stack([words.hash(starts, end) for end in span_ends]).view(
        np.int64
    )
    return hashes, inverse, words.owners


def _build_count_matrix(rows: np.ndarray, columns: np.ndarray) -> _CountMatrix:
    packed_coords = np.sort((rows[:, None] << 32 | columns)[columns >= 0])
    run_starts, run_lengths = find_runs(packed_coords)
    return _CountMatrix(*np.divmod(packed_coords[run_starts], 1 << 32), run_lengths)


def _vectorise_texts(texts: Sequence[str], features: np.ndarray) -> _CountMatrix:
    """Count the occurrences of each feature in each text. ``features`` must be sorted."""
    hashes, inverse, text_indices = _extract_word_features(texts)
    columns = lookup_sorted(features, hashes.ravel()).reshape(hashes.shape)
    in_vocabulary = (columns >= 0).any(1)[inverse]
    return _build_count_matrix(
        text_indices[in_vocabulary], columns[inverse[in_vocabulary]]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        hashes, inverse, text_indices = _extract_word_features(
            to_string_list(batch["text"])
        )
        features, columns = np.unique(hashes, return_inverse=True)
        rows, columns, _ = _build_count_matrix(
            text_indices, columns.reshape(hashes.shape)[inverse]
        )
        grade_sums = np.bincount(columns, batch["grade"].to_numpy()[rows]).astype(float)
        yield pa.record_batch(
            {"feature": features, "texts": np.bincount(columns), "grades": grade_sums}
        )


def _select_features(
    examples: DataFrame, mean_grade: float, max_features: int
) -> np.ndarray:
    """Select the features most associated with above-average grades, requiring two texts each."""
    top_features = (
        examples.mapInArrow(
            _count_features, "feature BIGINT, texts BIGINT, grades DOUBLE"
        )
        .groupBy("feature")
        .agg(*exprs("sum(texts) AS texts", "sum(grades) AS grades"))
        .withColumn(
            "trend", (F.col("grades") - F.col("texts") * mean_grade) / F.sqrt("texts")
        )
        .where("texts > 1 AND trend > 0")
        .orderBy(F.desc("trend"), "feature")
        .select("feature")
        .take(max_features)
    )
    return np.sort(np.array([row["feature"] for row in top_features], np.int64))


def _build_design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[_CountMatrix, np.ndarray]:
    """Collect the feature counts and grades of the examples in a deterministic order."""

    def encode_counts(texts: Sequence[str]) -> pa.ListArray:
        rows, columns, frequencies = _vectorise_texts(texts, features)
        return to_list_array(
            columns << 32 | frequencies, np.bincount(rows, minlength=len(texts))
        )

    encoded = examples.select(
        F.xxhash64("text"), "grade", apply_text_udf(encode_counts, "ARRAY<BIGINT>")
    )
    table = encoded.toDF("key", "grade", "cells").toArrow()
    table = table.sort_by([("key", "ascending"), ("grade", "ascending")])
    cells = table["cells"].combine_chunks()
    rows = lengths_to_parent_indices(cells.value_lengths().to_numpy())
    counts = _CountMatrix(rows, *np.divmod(cells.flatten().to_numpy(), 1 << 32))
    return counts, table["grade"].to_numpy()


def _compute_squared_z_scores(counts: _CountMatrix, grades: np.ndarray) -> np.ndarray:
    """Return the squared z-score of each feature's mean grade against the overall mean."""
    standardised = (grades - grades.mean()) / grades.std()
    totals = np.bincount(counts.columns, standardised[counts.rows])
    return np.maximum(totals**2 / np.bincount(counts.columns), 1e-12)


def _fit(
    counts: _CountMatrix, levels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximising the penalised likelihood with proximal Adam.

    Thresholds are parameterised as the first value and the log of each gap to keep them ordered.
    """
    rows = counts.rows
    columns = counts.columns
    values = counts.values()
    n_features = len(penalties)
    cum_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_cutpoints = np.log(cum_probs / (1 - cum_probs))
    params = np.concatenate(
        [
            np.zeros(n_features),
            initial_cutpoints[:1],
            np.log(np.diff(initial_cutpoints)),
        ]
    )
    weights, first_cutpoint, log_gaps = np.split(params, [n_features, n_features + 1])
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum([*first_cutpoint, *np.exp(log_gaps)]), [np.inf]]
        )
        scores = np.bincount(rows, weights[columns] * values, len(levels))
        lower = _logistic(cutpoints[levels] - scores)
        upper = _logistic(cutpoints[levels + 1] - scores)
        likelihood = np.maximum(upper - lower, 1e-12)
        cutpoint_grad = np.bincount(
            levels, lower * (1 - lower) / likelihood, len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            levels + 1, upper * (1 - upper) / likelihood, len(cutpoints)
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(log_gaps)
        )
        weight_grad = np.bincount(
            columns, (1 - lower - upper)[rows] * values, n_features
        )
        gradient = np.append(weight_grad, gap_grad)

        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        rates = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            / np.sqrt(moment2 / (1 - 0.99**step) + 1e-2)
        )
        params -= rates * moment1 / (1 - 0.9**step)
        weights -= np.clip(
            weights, -penalties * rates[:n_features], penalties * rates[:n_features]
        )
    return weights, np.cumsum([*first_cutpoint, *np.exp(log_gaps)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
