"""Benchmark decontamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every word n-gram is hashed, and a window's *fingerprint* is its minimum n-gram hash. Identical windows have the same
fingerprint, so there are no false negatives. Adjacent windows usually share a fingerprint, so only about two in seven
are retained. Documents and benchmark items are joined on fingerprint, then each candidate match is expanded to the
surrounding windows and verified word for word. Implemented entirely with DataFrame operations.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hirelens.frames import union_all, with_columns_computed_once
from hirelens.llm.corpus import prepare_texts, exclude_documents
from hirelens.sources.scratch import materialize, materialize_with_metrics, tidy

WINDOW_WORDS = 10
BROADCAST_THRESHOLD_BYTES = 64 << 20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_BYTES_PER_BROADCAST_ROW = 48


def tokenize_words(text: Column | str) -> Column:
    """Split text into words of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class _WinnowingMatcher:
    """Matches passages of `shortest` to `longest` words by the fingerprint of their first `shortest` words."""

    shortest: int
    longest: int

    @property
    def gram_words(self) -> int:
        return (self.shortest + 1) // 2

    @property
    def n_grams(self) -> int:
        return self.shortest - self.gram_words + 1

    def windows(self, texts: DataFrame) -> DataFrame:
        """Explode `words` into windows with `start`, `fingerprint` and `another` (fingerprint is newly selected)."""
        words = col("words")
        grams = col("grams")
        start = col("start")
        positions = sequence(lit(0), size(words) - self.gram_words)
        hashes = transform(
            positions,
            lambda pos: xxhash64(*(words[pos + i] for i in range(self.gram_words))),
        )
        hashed = with_columns_computed_once(
            texts.filter(size(words) >= self.shortest), grams=hashes
        )
        windowed = hashed.withColumn(
            "start", explode(sequence(lit(0), size(words) - self.shortest))
        )
        windowed = with_columns_computed_once(
            windowed,
            fingerprint=least(*(grams[start + i] for i in (0, *range(self.n_grams)))),
        )
        # Select a new rightmost minimum when it has just entered the window or the previous minimum has just left.
        min_entered = grams[start + self.n_grams - 1] == col("fingerprint")
        min_exited = coalesce(get(grams, start - 1) < col("fingerprint"), lit(True))
        return windowed.withColumn("another", min_entered | min_exited)


def _extract_passage(words_col: str, start: Column, length: Column) -> Column:
    return array_join(F.slice(words_col, start + 1, length), " ").alias("passage")


def _broadcast_if_small(df: DataFrame, n_bytes: int, broadcast_bytes: int) -> DataFrame:
    return broadcast(df) if n_bytes <= broadcast_bytes else df


def _find_occurrences(
    texts: DataFrame, items: DataFrame, matcher: _WinnowingMatcher, broadcast_bytes: int
) -> DataFrame:
    length = least(size("words"), lit(matcher.longest))
    windows = matcher.windows(items).filter(col("start") + length <= size("words"))
    passages = windows.select(
        "item_id", "fingerprint", _extract_passage("words", col("start"), length)
    )
    passages, metrics = materialize_with_metrics(
        passages.distinct(), n=count("*"), text=F.sum(octet_length("passage"))
    )
    key_bytes = metrics["n"] * _BYTES_PER_BROADCAST_ROW
    fingerprints = _broadcast_if_small(
        materialize(passages.select("fingerprint").distinct()),
        key_bytes,
        broadcast_bytes,
    )
    passages = _broadcast_if_small(
        passages, key_bytes + 2 * (metrics["text"] or 0), broadcast_bytes
    )

    # Carry the words covered by each fingerprint's windows to avoid joining matches back to the full text.
    context_words = F.slice(
        "words", col("start") + 1, matcher.n_grams - 1 + matcher.longest
    ).alias("nearby")
    winnowed = (
        matcher.windows(texts)
        .filter("another")
        .select("doc_id", "start", "fingerprint", context_words)
    )
    candidates = winnowed.join(fingerprints, "fingerprint", "left_semi")
    candidate_passages = (
        candidates.withColumn(
            "step", explode(sequence(lit(0), lit(matcher.n_grams - 1)))
        )
        .withColumn(
            "length", explode(sequence(lit(matcher.shortest), lit(matcher.longest)))
        )
        .filter(col("step") + col("length") <= size("nearby"))
        .select(
            "doc_id",
            (col("start") + col("step")).alias("start"),
            "length",
            "fingerprint",
            _extract_passage("nearby", col("step"), col("length")),
        )
    )
    return candidate_passages.join(passages, ["fingerprint", "passage"]).select(
        "doc_id", "start", "length", "item_id"
    )


def _find_all_occurrences(
    texts: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return benchmark window matches as (`doc_id`, `start`, `length`, `item_id`), possibly with duplicates."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = with_columns_computed_once(texts, words=tokenize_words("text"))
    items = benchmark.select(
        "item_id", tokenize_words(col("text").cast("string")).alias("words")
    )
    n_words = array_size("words")
    short_length = when(n_words.between(1, window_words - 1), n_words)
    items, length_bounds = materialize_with_metrics(
        items, shortest=F.min(short_length), longest=F.max(short_length)
    )
    subsets = [
        (
            items.filter(n_words >= window_words),
            _WinnowingMatcher(window_words, window_words),
        )
    ]
    if length_bounds["shortest"]:
        subsets.append(
            (items.filter(short_length.isNotNull()), _WinnowingMatcher(**length_bounds))
        )
    return union_all(
        *(
            _find_occurrences(texts, subset, matcher, broadcast_bytes)
            for subset, matcher in subsets
        )
    )


@tidy
def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each document's `n_words`, contaminated word count `n_hit`, matched `spans` and benchmark `item_ids`.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if shorter.
    A span is a maximal run of matched words, [`start`, `end`). Null text has no words. Duplicate items count once, and
    items with a null id still match but are not listed. Documents with a null id are dropped, duplicate ids resolve
    to the maximum text, and other columns are ignored. If the benchmark's measured size fits `broadcast_bytes`, it is
    broadcast to avoid shuffling text; otherwise a shuffle join is used.
    """
    texts = prepare_texts(documents)
    matches = _find_all_occurrences(texts, benchmark, window_words, broadcast_bytes)
    windows = collect_set(struct("start", "length"))
    covered_positions = transform(
        windows, lambda window: sequence(window.start, window.start + window.length - 1)
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(array_distinct(flatten(covered_positions))).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = col("hit")
    span_starts = F.filter(
        hit_positions, lambda pos, i: ~get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        hit_positions, lambda pos, i: ~get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        span_starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    word_counts = texts.select(
        "doc_id", size(tokenize_words("text")).cast("long").alias("n_words")
    )
    return word_counts.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce(array_size(hit_positions), lit(0)).cast("long").alias("n_hit"),
        coalesce(spans, array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


@tidy
def _find_contaminated_ids(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    return (
        _find_all_occurrences(
            prepare_texts(documents), benchmark, window_words, BROADCAST_THRESHOLD_BYTES
        )
        .select("doc_id")
        .distinct()
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that match the benchmark (see `contamination`), preserving all columns."""
    return exclude_documents(
        documents, _find_contaminated_ids(documents, benchmark, window_words)
    )
