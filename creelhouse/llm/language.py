"""Word-based language identification with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is padded with spaces and scored by the mean over its known n-grams, starting
with the longest and backing off to shorter ones if none match. See Jauhiainen et al., "HeLI, a
word-based backoff method for language identification", 2016.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.llm.arrays import (
    distinct,
    lengths_to_parent_indices,
    group_indices_by_value,
    concat_ranges,
)
from creelhouse.llm.batches import apply_text_udf, split_batches, to_string_list
from creelhouse.llm.frames import with_struct_fields
from creelhouse.llm.words import Words, letters
from creelhouse.storage.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Relative frequency assumed for a feature that was not seen in a language.
UNSEEN_FREQUENCY = 1e-7
_WHOLE_WORD_ORDER = 0
_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Sparse model with one entry per (feature, language), sorted by the feature hash in ``keys``.

    ``gains`` are log frequencies relative to that of an unseen feature.
    """

    languages: Sequence[str]
    longest_ngram: int
    keys: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        words = Words(texts, letters)
        if self.languages and (has_words := words.counts > 0).any():
            unique_indices, inverse = distinct(words.hashes())
            gains = self._word_gains(words, unique_indices)
            totals = [
                np.bincount(words.owners, column[inverse], len(texts))
                for column in gains.T
            ]
            means = np.transpose(totals)[has_words] / words.counts[has_words, None]
            predictions[has_words] = np.array(self.languages, object)[means.argmax(1)]
            scores[has_words] = 1 / np.exp(means - means.max(1, keepdims=True)).sum(1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _word_gains(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Return a row of per-language gains for each word in ``word_indices``."""
        num_languages = len(self.languages)
        gains = np.zeros((len(word_indices), num_languages))
        unmatched = np.arange(len(word_indices))
        for order in (_WHOLE_WORD_ORDER, *range(self.longest_ngram, 0, -1)):
            parent_indices, keys = _hash_features(words, word_indices[unmatched], order)
            match_starts = self.keys.searchsorted(keys)
            match_counts = self.keys.searchsorted(keys, "right") - match_starts
            entries = concat_ranges(match_starts, match_counts)
            flat_indices = (
                np.repeat(parent_indices, match_counts) * num_languages
                + self.language_numbers[entries]
            )
            sums = np.bincount(
                flat_indices, self.gains[entries], len(unmatched) * num_languages
            )
            known_counts = np.bincount(
                parent_indices[match_counts > 0], minlength=len(unmatched)
            )
            gains[unmatched] = (
                sums.reshape(-1, num_languages) / np.maximum(known_counts, 1)[:, None]
            )
            unmatched = unmatched[known_counts == 0]
        return gains


def train_language_model(
    training_df: DataFrame,
    documents_per_language: int = 5_000,
    longest_ngram: int = 5,
    max_entries: int = 8_000_000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language.

    A language with more than ``documents_per_language`` rows is downsampled to about that many by a
    hash of ``doc_id``. Features below a minimum relative frequency are pruned, with the threshold
    chosen so that the model has at most ``max_entries`` entries across all languages.
    """
    training_df = training_df.where("lang IS NOT NULL").selectExpr(
        "doc_id", "string(lang) AS lang", "string(text) AS text"
    )
    lang_counts = (
        training_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = [row["lang"] for row in lang_counts]
    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    row_count = F.get(
        F.lit([row["count"] for row in lang_counts]).cast("array<bigint>"),
        lang_id.cast("int"),
    )
    sample_df = training_df.where(
        F.pmod(F.xxhash64("doc_id"), row_count) < documents_per_language
    )
    partial_counts_df = sample_df.select(lang_id.alias("language"), "text").mapInArrow(
        partial(_count_features, longest_ngram=longest_ngram),
        "language BIGINT, size BIGINT, key BIGINT, times DOUBLE",
    )
    min_frequency = max(
        len(languages) * (longest_ngram + 1) / max_entries, UNSEEN_FREQUENCY
    )
    with ScratchSpace(training_df.sparkSession, "language") as scratch:
        counts_df = scratch.save(
            partial_counts_df.groupBy("language", "size", "key").agg(
                F.sum("times").alias("times")
            )
        )
        totals_df = counts_df.groupBy("language", "size").agg(
            F.sum("times").alias("total")
        )
        entries = (
            counts_df.join(F.broadcast(totals_df), ["language", "size"])
            .selectExpr(
                "key", "smallint(language) AS language", "times / total AS frequency"
            )
            .where(F.col("frequency") >= min_frequency)
            .toArrow()
            .sort_by([("key", "ascending"), ("language", "ascending")])
        )
    keys, lang_ids, frequencies = (column.to_numpy() for column in entries.columns)
    gains = np.log(frequencies / UNSEEN_FREQUENCY).astype(np.float32)
    return LanguageModel(languages, longest_ngram, keys, lang_ids, gains)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row using only its full ``text``, without a shuffle.

    ``score`` is the top language's softmax probability over the mean per-word log likelihoods: near
    1 for one clear language, near 1/2 for an even mix of two. Ties go to the language that sorts
    first. The result is ``und`` and 0 if the text is null or has no letters, or if the model has no
    languages. Duplicate rows are preserved, and existing columns with these names are replaced.
    """
    prediction = apply_text_udf(model.predict, "lang_pred STRING, score DOUBLE")
    return with_struct_fields(documents, prediction, "lang_pred", "score")


def _hash_features(
    words: Words, word_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position in ``word_indices`` and the hash of each selected word or its n-grams."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(word_indices)), words.hash(starts, ends).view(np.int64)
    counts = np.maximum(ends - starts + 3 - order, 0)
    offsets = concat_ranges(starts - 1, counts)
    return (
        lengths_to_parent_indices(counts),
        words.hash(offsets, offsets + order).view(np.int64) + order,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        for lang_id, row_indices in group_indices_by_value(
            batch["language"].to_numpy()
        ):
            words = Words(to_string_list(batch["text"].take(row_indices)), letters)
            unique_indices, inverse = distinct(words.hashes())
            word_counts = np.bincount(inverse)
            for order in range(longest_ngram + 1):
                parent_indices, keys = _hash_features(words, unique_indices, order)
                keys, key_indices = np.unique(keys, return_inverse=True)
                yield pa.record_batch(
                    {
                        "language": np.full(len(keys), lang_id),
                        "size": np.full(len(keys), order),
                        "key": keys,
                        "times": np.bincount(
                            key_indices, word_counts[parent_indices]
                        ).astype(float),
                    }
                )
