"""A toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation produces confirmed positives but few confirmed negatives. The unlabelled corpus is a mixture with a known
fraction of toxic documents, the class *prior*, so the negative-class risk is the unlabelled risk minus the
prior-weighted risk on the positives. Keeping this estimate non-negative prevents overfitting to the positives.

Each document is a binary bag of hashed words. Corpus-wide document frequencies are used to select the features
(`cues`): words that are significantly more frequent in the positives. The corpus is then hash-partitioned into shards
of bounded size. Each shard trains a linear model on its own documents and all positives, and the models are averaged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, pmod, when, xxhash64

from hirelens.llm.corpus import prepare_texts, exclude_documents
from hirelens.llm.kernels import arrays
from hirelens.llm.kernels.words import Words, build_translation_table
from hirelens.llm.tasks import map_texts
from hirelens.session import default_settings
from hirelens.sources.scratch import (
    LOW_FOOTPRINT_SETTINGS,
    materialize_with_count,
    release,
    tidy,
)

SLOT_BITS = 24
MIN_EVIDENCE = 5.0

_WORD_TRANSLATION = build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()), fold_case=True
)
_BIAS = -1
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_DROPOUT = 0.5
_L2_PENALTY = 0.03


def _hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word hash slots and the row offsets. Words are runs of letters, marks and digits."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        _WORD_TRANSLATION,
    )
    return arrays.sorted_unique_per_row(
        (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32), words.offsets
    )


def _extract_feature_indices(
    texts: pa.Array, feature_slots: np.ndarray
) -> pa.ListArray:
    """Return the indices into `feature_slots` of the features present in each text."""
    slots, offsets = _hash_words_to_slots(texts)
    match_indices = np.flatnonzero(np.isin(slots, feature_slots, kind="table"))
    return arrays.list_array(
        np.searchsorted(feature_slots, slots[match_indices]).astype(np.int32),
        np.searchsorted(match_indices, offsets),
    )


@dataclass(frozen=True)
class _CueMatrix:
    """A sparse binary document-feature matrix in COO format. Weight vectors hold the bias as their last element."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, feature_indices: pa.Array | pa.ChunkedArray) -> "_CueMatrix":
        rows = arrays.lengths_to_row_indices(
            pc.list_value_length(feature_indices).to_numpy()
        )
        return cls(
            len(feature_indices),
            rows,
            pc.list_flatten(feature_indices).to_numpy().astype(np.int64),
        )

    def thinned(self, rng: np.random.Generator) -> "_CueMatrix":
        keep_indices = np.flatnonzero(
            rng.random(len(self.rows), np.float32) >= _DROPOUT
        )
        return _CueMatrix(
            self.n_rows, self.rows[keep_indices], self.columns[keep_indices]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(self.rows, weights[self.columns], self.n_rows) + weights[_BIAS]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every document as a negative."""
        scores = self.scores(weights)
        margin_gradients = scores * (1 - scores) / self.n_rows
        return scores.mean(), np.append(
            np.bincount(self.columns, margin_gradients[self.rows], len(weights) - 1),
            margin_gradients.sum(),
        )


def _train(
    positives: _CueMatrix, unlabelled: _CueMatrix, prior: float, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the non-negative PU risk using Adam with a per-feature L2 penalty.

    Each step applies 50% feature dropout to prevent co-adaptation, so that each feature is predictive on its own.
    """
    weights = np.append(np.zeros(len(penalties)), math.log(prior / (1 - prior)))
    rng = np.random.default_rng(0)
    penalties = np.append(penalties, 0)
    first_moment = np.zeros(len(weights))
    second_moment = np.zeros(len(weights))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_loss, positive_gradient = positives.thinned(rng).mean_score(weights)
        unlabelled_loss, unlabelled_gradient = unlabelled.thinned(rng).mean_score(
            weights
        )
        negative_risk = unlabelled_loss - prior * positive_loss
        negative_gradient = unlabelled_gradient - prior * positive_gradient
        # A risk estimate below zero can only come from overfitting, so take a gradient ascent step on it instead.
        gradient = (
            negative_gradient - prior * positive_gradient
            if negative_risk >= 0
            else -negative_gradient
        )
        gradient += penalties * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) * direction
        weights[:_BIAS] = np.maximum(weights[:_BIAS], 0)
    return weights


def _document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    def count_slots(batch: pa.RecordBatch) -> dict:
        slots, counts = np.unique(
            _hash_words_to_slots(batch["text"])[0], return_counts=True
        )
        return {"slot": slots, "n": counts}

    return (
        map_texts(texts.select("text"), count_slots, "slot int, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias(output_col))
    )


def _select_features(
    texts: DataFrame, positives: DataFrame, base_rate: float
) -> pa.Table:
    """Return each `slot` significantly overrepresented in the positives, with its log-likelihood ratio as `evidence`."""
    # When positives are a tiny fraction of the corpus, a single occurrence of any rare word would look significant.
    candidates = _document_frequencies(positives, "seen").filter("seen > 1")
    counts = candidates.join(_document_frequencies(texts, "n_documents"), "slot")
    n_positives = col("seen")
    n_others = col("n_documents") - col("seen")
    positive_rate = n_positives / col("n_documents")
    others_llr = when(
        n_others > 0,
        n_others * log((1 - positive_rate) / lit(max(1 - base_rate, 1e-12))),
    ).otherwise(0)
    overrepresented = counts.filter(positive_rate > base_rate).withColumn(
        "evidence", n_positives * log(positive_rate / base_rate) + others_llr
    )
    return (
        overrepresented.filter(col("evidence") >= MIN_EVIDENCE)
        .select("slot", "evidence")
        .toArrow()
        .sort_by("slot")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier over hashed words.

    `cues` holds at most 2 ** `SLOT_BITS` feature slots in ascending order. `weights` holds their weights, then the bias.
    """

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        positive_labels: DataFrame,
        prior: float,
        max_examples: int = 20_000,
        shard_documents: int = 50_000,
    ) -> "ToxicityModel":
        """Fit the model on all documents, treating those with a `doc_id` in `positive_labels` as confirmed toxic.

        `prior` is the fraction of toxic documents in the corpus. At most `max_examples` positives are sampled by a
        hash of the id, and every document is used as unlabelled data. Null, duplicate or unknown ids in
        `positive_labels` are ignored. With no positives or no selected features, the model always predicts non-toxic.
        """
        if not 0 < prior < 1:
            raise ValueError("the prior must lie between 0 and 1")
        spark = documents.sparkSession
        texts = prepare_texts(documents)
        positive_ids = texts.select("doc_id").join(
            positive_labels.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_ids = positive_ids.orderBy(xxhash64("doc_id")).limit(max_examples)
        with default_settings(spark, LOW_FOOTPRINT_SETTINGS):
            positives, n_positives = materialize_with_count(
                texts.join(broadcast(sampled_ids), "doc_id", "left_semi")
            )
            n_documents = texts.count()
            selected_features = (
                _select_features(texts, positives, n_positives / n_documents)
                if n_positives
                else ()
            )
            if not len(selected_features):
                release(positives)
                return cls(
                    np.zeros(0, np.int32),
                    np.array([min(math.log(prior / (1 - prior)), -1.0)]),
                )
            feature_slots = selected_features["slot"].to_numpy()
            penalties = (
                _L2_PENALTY
                * prior
                / n_positives
                * (MIN_EVIDENCE / selected_features["evidence"].to_numpy()) ** 2
            )

            def extract_features(df: DataFrame) -> DataFrame:
                def extract_batch(batch: pa.RecordBatch) -> dict:
                    return {
                        "doc_id": batch["doc_id"],
                        "cues": _extract_feature_indices(batch["text"], feature_slots),
                    }

                return map_texts(df, extract_batch, "doc_id long, cues array<int>")

            positive_features = (
                extract_features(positives).toArrow().sort_by("doc_id")["cues"]
            )
            broadcast_positives = spark.sparkContext.broadcast(
                _CueMatrix.of(positive_features)
            )
            release(positives)

            def train_shard(shard: pa.Table) -> pa.Table:
                weights = _train(
                    broadcast_positives.value,
                    _CueMatrix.of(shard.sort_by("doc_id")["cues"]),
                    prior,
                    penalties,
                )
                nonzero_indices = np.flatnonzero(weights)
                return pa.table(
                    {
                        "place": nonzero_indices,
                        "weight": weights[nonzero_indices] * len(shard) / n_documents,
                    }
                )

            shard_id = pmod(
                xxhash64("doc_id"), lit(math.ceil(n_documents / shard_documents))
            )
            shards = (
                extract_features(texts).withColumn("shard", shard_id).groupBy("shard")
            )
            averaged_weights = (
                shards.applyInArrow(train_shard, "place long, weight double")
                .groupBy("place")
                .sum("weight")
                .toArrow()
            )
        weights = np.zeros(len(feature_slots) + 1)
        weights[averaged_weights[0].to_numpy()] = averaged_weights[1].to_numpy()
        is_active = weights[:_BIAS] > 0
        return cls(feature_slots[is_active], weights[np.append(is_active, True)])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's toxicity `score` from 0 to 1. A score of 0.5 or higher means it is likely toxic.

        Null or empty text scores the same as text with no features, and identical texts have identical scores. Rows
        with a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            feature_matrix = _CueMatrix.of(
                _extract_feature_indices(batch["text"], self.cues)
            )
            return {
                "doc_id": batch["doc_id"],
                "score": feature_matrix.scores(self.weights),
            }

        return tidy(map_texts)(
            prepare_texts(documents), score_batch, "doc_id long, score double"
        )

    def drop_toxic(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the documents that score below `min_score`, preserving all columns."""
        return exclude_documents(
            documents, self.score(documents).filter(col("score") >= min_score)
        )
