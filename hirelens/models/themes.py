"""Extract recurring themes from interviewer notes and measure their association with rejection.

Themes are not predefined. Each frequent content word is a seed that is expanded into the longest phrase it almost
always appears in, so "hints" becomes "needed many hints for". Seeds that expand to the same phrase form one theme.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from hirelens.frames import union_all, with_columns_computed_once
from hirelens.functions import array_literal
from hirelens.functions.text import words
from hirelens.operators.events import stage_filter
from hirelens.operators.scorecards import has_valid_score
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.sources.scratch import materialize, materialize_with_metrics
from hirelens.stages import STAGES, StageModel

# A neighbor is a collocate of a word if it appears at the same offset in at least this fraction of its occurrences.
_COHESION_THRESHOLD = 0.8
_INITIAL_CONTEXT_RADIUS = 8
_SENTENCE_END = r"[.!?;\n]"


def feedback_themes(
    scorecards: DataFrame,
    events: DataFrame,
    min_support: float = 0.002,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return themes found in at least a `min_support` fraction of sentences, most associated with rejection first.

    `rejection_rate` is the fraction rejected among a theme's `n_decided` candidates (those either hired or rejected).
    `lift` is its ratio to the baseline rate among all decided candidates with notes, and `z_score` is the difference
    between the two rates in standard errors. Each candidate counts once, even if several notes mention the theme.
    """
    sentences = scorecards.select(
        "candidate_id",
        when(has_valid_score(), col("score")).alias("score"),
        explode(split("notes", _SENTENCE_END)).alias("text"),
    ).filter(col("text") != "")
    mentions = _aggregate_mentions(sentences, _discover_themes(sentences, min_support))

    decisions = stage_filter(events, [stages.hired, stages.rejected]).groupBy(
        "candidate_id"
    )
    decisions = decisions.agg(
        F.min((col("stage_name") == stages.rejected).cast("int")).alias("rejected")
    )
    decisions_with_notes = decisions.join(
        sentences.select("candidate_id").distinct(), "candidate_id"
    )
    baseline = lit(decisions_with_notes.agg(avg("rejected")).first()[0]).cast("double")

    themes = (
        mentions.join(decisions, "candidate_id", "left")
        .groupBy("theme")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            count("*").alias("n_candidates"),
            try_divide(F.sum("score_total"), F.sum("n_scores")).alias("avg_score"),
            count("rejected").alias("n_decided"),
            avg("rejected").alias("rejection_rate"),
        )
    )
    std_err = sqrt(try_divide(baseline * (1 - baseline), "n_decided"))
    scored_themes = themes.withColumns(
        {
            "lift": try_divide("rejection_rate", baseline),
            "z_score": try_divide(col("rejection_rate") - baseline, std_err),
        }
    )
    return scored_themes.orderBy(desc("z_score"), "theme")


def _discover_themes(sentences: DataFrame, min_support: float) -> DataFrame:
    """Return each recurring `theme`, with one `word` from it to use as a join key."""
    sentence_counts = (
        sentences.groupBy("text").count().select("count", words("text").alias("words"))
    )
    sentence_counts, metrics = materialize_with_metrics(
        sentence_counts, n=F.sum("count")
    )
    occurrences = sentence_counts.select(
        "count", "words", posexplode("words").alias("at", "word")
    )
    stop_words = array_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "string"
    )
    vocab = occurrences.groupBy("word").agg(F.sum("count").alias("n_word"))
    vocab = vocab.filter(col("n_word") >= max(2, min_support * (metrics["n"] or 0)))
    seeds = materialize(vocab.filter(~array_contains(stop_words, col("word"))))
    completed = []
    radius = _INITIAL_CONTEXT_RADIUS
    while True:
        phrases, pending = materialize_with_metrics(
            _expand_phrases(occurrences, seeds, radius), n=count_if("may_grow")
        )
        completed.append(phrases.filter("NOT may_grow"))
        if not pending["n"]:
            return materialize(
                union_all(*completed).groupBy("theme").agg(F.min("word").alias("word"))
            )
        seeds = phrases.filter("may_grow").select("word", "n_word")
        radius = 4 * radius


def _expand_phrases(occurrences: DataFrame, seeds: DataFrame, radius: int) -> DataFrame:
    """Expand each seed word into the contiguous run of its collocates within `radius` words.

    `may_grow` flags phrases that reach the edge of the context window and may extend beyond it.
    """
    window_start = greatest(col("at") - radius, lit(0))
    context_words = F.slice(
        "words", window_start + 1, col("at") - window_start + radius + 1
    ).alias("nearby")
    contexts = occurrences.select(
        "word", "count", context_words, (window_start - col("at")).alias("shift")
    )
    contexts = salted_lookup_join(contexts, seeds, ["word"], "nearby")
    contexts = contexts.select("*", posexplode("nearby").alias("place", "other"))
    neighbors = contexts.groupBy(
        "word", "n_word", (col("place") + col("shift")).alias("offset"), "other"
    )
    collocates = neighbors.agg(F.sum("count").alias("n")).filter(
        col("n") >= _COHESION_THRESHOLD * col("n_word")
    )
    sorted_collocates = sort_array(collect_list(struct("offset", "other")))
    seed_index = array_position(sorted_collocates["offset"], 0) - 1
    phrase = F.filter(
        sorted_collocates,
        lambda neighbor, index: neighbor["offset"] == index - seed_index,
    )
    return collocates.groupBy("word", "n_word").agg(
        array_join(phrase["other"], " ").alias("theme"),
        exists(phrase, lambda neighbor: F.abs(neighbor["offset"]) == radius).alias(
            "may_grow"
        ),
    )


def _aggregate_mentions(sentences: DataFrame, themes: DataFrame) -> DataFrame:
    """Count the matching sentences and aggregate their scores per candidate and theme."""

    def pad(text: Column) -> Column:
        return concat(lit(" "), text, lit(" "))

    tokenized = with_columns_computed_once(sentences, words=words("text"))
    tokenized = with_columns_computed_once(
        tokenized, line=pad(array_join("words", " "))
    )
    tokenized = tokenized.withColumn("word", explode(array_distinct("words")))
    matches = salted_lookup_join(tokenized, themes, ["word"], "line").filter(
        col("line").contains(pad(col("theme")))
    )
    return matches.groupBy("candidate_id", "theme").agg(
        count("*").alias("n_mentions"),
        F.sum("score").alias("score_total"),
        count("score").alias("n_scores"),
    )
