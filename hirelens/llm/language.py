"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of its letter 1-, 2- and 3-grams, using feature hashing
into a fixed number of slots. Spherical k-means fits several centroids per language to cover its scripts and
registers. A text is assigned to the centroid with the highest cosine similarity, and is rejected as an outlier if
its distance exceeds the nearest-centroid distance of almost all of that language's training texts.
"""

import functools
import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    isnotnull,
    lit,
    percentile,
    when,
    xxhash64,
)

from hirelens.frames import top_n_per_group
from hirelens.llm.corpus import prepare_texts
from hirelens.llm.tasks import map_batches, map_texts, iter_text_slices
from hirelens.session import default_settings
from hirelens.sources.scratch import LOW_FOOTPRINT_SETTINGS, tidy

UNDETERMINED = "und"
SLOT_BITS = 13
MAX_LANGUAGES = 1_000

_N_SLOTS = 1 << SLOT_BITS
_MAX_NGRAM_LENGTH = 3
_CHARACTERS_PER_BATCH = 1 << 18
_K_MEANS_ITERATIONS = 15
# Unseen texts tend to be slightly further from the centroids than the training texts.
_TOLERANCE = 0.85
_SPACE = ord(" ")


@functools.cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = "".join(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of the text's n-grams and their counts. Both are empty if the text has no letters."""
    code_points = _build_letter_table().take(
        np.frombuffer(f"  {text} ".encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE
    is_letter[0] = True
    code_points = code_points[1:][is_letter[1:] | is_letter[:-1]]
    counts = np.zeros(_N_SLOTS, np.int64)
    for start in range(
        0, len(code_points) if len(code_points) > 1 else 0, _CHARACTERS_PER_BATCH
    ):
        hashes = np.ones(
            min(_CHARACTERS_PER_BATCH, len(code_points) - start), np.uint32
        )
        for offset in range(_MAX_NGRAM_LENGTH):
            next_chars = code_points[start + offset : start + offset + len(hashes)]
            hashes = (hashes[: len(next_chars)] ^ next_chars) * np.uint32(0x9E3779B1)
            counts += np.bincount(
                hashes >> np.uint32(32 - SLOT_BITS), minlength=_N_SLOTS
            )
    slots = np.flatnonzero(counts > 0)
    return slots, counts[slots]


def _tfidf_unit_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[slots]
    return slots, weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        n_documents = np.zeros(_N_SLOTS + 1, np.int64)
        for batch in iter_text_slices(batches):
            n_documents[-1] += len(batch)
            for text in batch["text"].to_pylist():
                n_documents[_count_ngrams(text)[0]] += 1
        yield pa.record_batch({"slot": np.arange(len(n_documents)), "n": n_documents})

    totals = np.zeros(_N_SLOTS + 1)
    for slot, n in (
        map_batches(texts.select("text"), count_docs, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .collect()
    ):
        totals[slot] = n
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` documents per language. Large languages are downsampled by hash before the shuffle."""
    sizes = dict(texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = json.dumps(
        {lang: (1.1 * sample_size + 30) / size for lang, size in sizes.items()}
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = texts.filter(
        sample_key <= from_json(lit(fractions), "map<string, double>")[col("lang")]
    )
    return top_n_per_group(sampled, ["lang"], [sample_key, "doc_id"], sample_size)


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` unit-length centroids, using k-means++ initialization."""
    rng = np.random.default_rng(0)
    centroids = vectors[:1]
    for _ in range(k - 1):
        distances = np.maximum(
            1 - (vectors @ centroids.T).max(axis=1).astype(np.float64), 1e-9
        )
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=distances / distances.sum())],
            ]
        )
    for _ in range(_K_MEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = (nearest == np.unique(nearest)[:, None]).astype(np.float32) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    `centroids` has one column per entry of `languages`; `radii` holds each language's maximum accepted cosine distance.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        centroids_per_language: int = 4,
        sample_per_language: int = 1_000,
        outlier_fraction: float = 0.005,
    ) -> "LanguageModel":
        """Fit the model on documents that have a `lang` label and at least one letter.

        Document frequencies and radii use the full training set; each radius excludes the furthest `outlier_fraction`.
        Centroids are fitted on up to `sample_per_language` documents per language, sampled by a hash of `doc_id`.
        Raises ValueError for more than `MAX_LANGUAGES` labels, since the model must fit in each task's memory.
        """
        labelled = labelled.select("doc_id", "text", col("lang").cast("string"))
        texts = prepare_texts(labelled, "lang").filter(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        sample = _sample_per_language(texts, sample_per_language)

        def fit_centroids(sample: pa.Table) -> pa.Table:
            vectors = np.zeros((len(sample), _N_SLOTS), np.float32)
            for row, vector in zip(sample.sort_by("doc_id").to_struct_array(), vectors):
                vector[row["slots"].values.to_numpy()] = row[
                    "weights"
                ].values.to_numpy()
            centroids = list(_spherical_k_means(vectors, centroids_per_language))
            return pa.table(
                {"lang": sample["lang"][: len(centroids)], "centroid": centroids}
            )

        def vectorize(batch: pa.RecordBatch) -> dict:
            slots, weights = zip(
                *(_tfidf_unit_vector(text, idf) for text in batch["text"].to_pylist())
            )
            return {
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "slots": list(slots),
                "weights": list(weights),
            }

        with default_settings(labelled.sparkSession, LOW_FOOTPRINT_SETTINGS):
            idf = _inverse_document_frequencies(texts)
            vectors = map_texts(
                sample,
                vectorize,
                "doc_id long, lang string, slots array<long>, weights array<float>",
            )
            clustered = vectors.groupBy("lang").applyInArrow(
                fit_centroids, "lang string, centroid array<float>"
            )
            centroid_rows = sorted(clustered.collect())
            centroids = np.array(
                [row["centroid"] for row in centroid_rows], np.float32
            ).reshape(-1, _N_SLOTS)
            model = cls(
                idf,
                np.ascontiguousarray(centroids.T),
                tuple(row["lang"] for row in centroid_rows),
            )
            correct_predictions = model._nearest(texts).filter("nearest_lang = lang")
            # Round down to limit the number of distinct values the exact percentile keeps in memory.
            radius = 1 - _TOLERANCE * percentile(
                floor(1_000 * col("cosine")) / 1_000, outlier_fraction
            )
            return replace(
                model,
                radii=dict(correct_predictions.groupBy("lang").agg(radius).collect()),
            )

    def _nearest(self, texts: DataFrame) -> DataFrame:
        """Classify each row, replacing `text` with the `nearest_lang`, `cosine` and `rejected` columns."""
        broadcast_model = texts.sparkSession.sparkContext.broadcast(self)
        other_columns = texts.drop("text").dtypes

        def classify(batch: pa.RecordBatch) -> dict:
            languages, cosines, rejected = zip(
                *map(broadcast_model.value._classify, batch["text"].to_pylist())
            )
            predictions = {
                "nearest_lang": list(languages),
                "cosine": list(cosines),
                "rejected": list(rejected),
            }
            return {name: batch[name] for name, _ in other_columns} | predictions

        schema = ", ".join(
            [
                *map(" ".join, other_columns),
                "nearest_lang string, cosine double, rejected boolean",
            ]
        )
        return map_texts(texts, classify, schema)

    def _classify(self, text: str) -> tuple[str, float, bool]:
        slots, weights = _tfidf_unit_vector(text, self.idf)
        if not len(slots) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(slots, axis=0)
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return language, cosine, 1 - cosine > self.radii.get(language, 1.0)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `nearest_lang`, `cosine` (0 to 1), `rejected` and `lang` (`und` if rejected) for each document.

        Ties are broken by language name, ascending. Texts that are null or have no letters get `und` with cosine 0,
        as do all texts if the model is empty. Rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id`
        keeping the maximum `text`, and other columns are ignored.
        """
        scored = tidy(self._nearest)(prepare_texts(documents))
        return scored.withColumn(
            "lang", when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
        )
