"""Skill-based models for suggesting roles and clustering candidates into sourcing segments."""

from datetime import date

import numpy
import pyarrow
from pyarrow import compute
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    nullif,
    pmod,
    sequence,
    size,
    struct,
)

from hirelens.functions.text import normalize_string
from hirelens.models.features import (
    is_before_cutoff,
    fit_vectorizer,
    deduplicate_with_weights,
)
from hirelens.operators.skills import with_skills
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_SMOOTHING = 0.05
_MILLION = 1_000_000

# Target sizes that limit per-task memory: skill tokens per candidate block, and model rows per role shard.
_SKILLS_PER_BLOCK = 250_000
_VOTES_PER_SHARE = 500_000


def suggest_roles(candidates: DataFrame, train_before: date) -> DataFrame:
    """Predict each candidate's most likely target role from their skills using naive Bayes.

    The model is a table of counts per skill and role. It is joined on skill to blocks of candidates, so it scales to
    any number of roles and skills. Only roles that share a skill with the candidate are scored. If there are none,
    the most common role is suggested. The suggestion is null if there is no training data.
    """
    profiles = _with_skill_tokens(candidates).withColumn(
        "target_role", nullif(normalize_string("target_role"), lit(""))
    )
    is_train = is_before_cutoff("applied_at", train_before) & isnotnull("target_role")
    profiles = materialize(
        profiles.select(
            "candidate_id", "target_role", "tokens", is_train.alias("teaches")
        )
    )
    train_df = profiles.filter("teaches").withColumnRenamed("target_role", "role")
    holdout_df = profiles.filter("NOT teaches")

    skill_role_counts = (
        train_df.withColumn("skill", explode("tokens")).groupBy("skill", "role").count()
    )
    skill_role_counts, n_weights = materialize_with_count(skill_role_counts)
    n_skills = skill_role_counts.select("skill").distinct().count()
    roles = train_df.groupBy("role").agg(
        log(count("*")).alias("prior"),
        log(_SMOOTHING / (F.sum(size("tokens")) + _SMOOTHING * n_skills)).alias(
            "unseen"
        ),
    )
    roles, most_common = materialize_with_metrics(
        roles, role=F.max(struct("prior", "role"))["role"]
    )
    # Fixed-point integers (millionths) make the sum order-independent, so identical skills get identical suggestions.
    gain = (log1p(col("count") / _SMOOTHING).cast("decimal(8, 6)") * _MILLION).cast(
        "long"
    )
    weights = salted_lookup_join(
        skill_role_counts, roles, ["role"], "skill"
    ).withColumn("gain", gain)

    top_per_shard = _find_top_roles(
        holdout_df.select("candidate_id", "tokens"), weights, n_weights
    )
    best_roles = top_per_shard.groupBy("candidate_id").agg(
        F.max(struct("score", "role")).alias("best")
    )
    suggested_role = coalesce("best.role", lit(most_common["role"])).alias(
        "suggested_role"
    )
    return holdout_df.join(best_roles, "candidate_id", "left").select(
        "candidate_id", "target_role", suggested_role
    )


def _find_top_roles(
    candidates: DataFrame, weights: DataFrame, n_weights: int
) -> DataFrame:
    """Return each candidate's top `role` and its `score` for every role shard that contains one of their skills.

    A common skill has a weight for nearly every role. Its weights are therefore sent once to each candidate block
    that uses the skill and summed within the task, so only the top scores are shuffled.
    """
    n_blocks = (
        candidates.agg(F.sum(size("tokens"))).first()[0] or 0
    ) // _SKILLS_PER_BLOCK + 1
    n_shards = n_weights // _VOTES_PER_SHARE + 1
    weights = weights.groupBy(
        "skill", pmod(F.hash("role"), lit(n_shards)).alias("share")
    )
    weights = materialize(
        weights.agg(
            collect_list(struct("role", "prior", "unseen", "gain")).alias("votes")
        )
    )
    block = pmod(F.hash("candidate_id"), lit(n_blocks)).alias("block")
    block_skills = candidates.select(block, explode("tokens").alias("skill")).distinct()
    block_weights = salted_lookup_join(block_skills, weights, ["skill"], "block")
    replicated = candidates.select(
        "*", block, explode(sequence(lit(0), lit(n_shards - 1))).alias("share")
    )

    # A nested function is serialized with the task, so this library need not be installed on the executors.
    def score_block(profiles: pyarrow.Table, model: pyarrow.Table) -> pyarrow.Table:
        weight_lists = model["votes"].combine_chunks()
        role_names, *numeric_fields = weight_lists.flatten().flatten()
        prior, unseen, gain = (values.to_numpy() for values in numeric_fields)
        unique_roles = role_names.unique().sort()
        role_ids = compute.index_in(role_names, unique_roles).to_numpy()
        index_ranges = numpy.split(
            numpy.arange(len(role_ids)),
            weight_lists.value_lengths().to_numpy().cumsum(),
        )
        indices_by_skill = dict(zip(model["skill"].to_pylist(), index_ranges))

        total_gains = numpy.zeros(len(unique_roles), numpy.int64)
        candidate_ids = []
        top_scores = []
        top_role_ids = []
        for candidate_id, skills in zip(
            profiles["candidate_id"].to_pylist(), profiles["tokens"].to_pylist()
        ):
            if matched_ranges := [
                indices_by_skill[skill] for skill in skills if skill in indices_by_skill
            ]:
                indices = numpy.concatenate(matched_ranges)
                matched_role_ids = role_ids[indices]
                numpy.add.at(total_gains, matched_role_ids, gain[indices])
                scores = (
                    prior[indices]
                    + len(skills) * unseen[indices]
                    + total_gains[matched_role_ids] / _MILLION
                )
                total_gains[matched_role_ids] = 0
                candidate_ids.append(candidate_id)
                top_scores.append(scores.max())
                top_role_ids.append(matched_role_ids[scores == top_scores[-1]].max())
        return pyarrow.table(
            {
                "candidate_id": pyarrow.array(candidate_ids, pyarrow.int64()),
                "score": pyarrow.array(top_scores, pyarrow.float64()),
                "role": unique_roles.take(pyarrow.array(top_role_ids, pyarrow.int32())),
            }
        )

    cogrouped = replicated.groupBy("block", "share").cogroup(
        block_weights.groupBy("block", "share")
    )
    return cogrouped.applyInArrow(
        score_block, "candidate_id long, score double, role string"
    )


def skill_segments(
    candidates: DataFrame, n_segments: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster candidates by skills using k-means on L2-normalized vectors, so long skill lists get no extra weight."""
    profiles = _with_skill_tokens(candidates).withColumn("n_skills", size("tokens"))
    examples, n_examples = materialize_with_count(
        deduplicate_with_weights(profiles, "tokens")
    )
    if not n_examples:
        return profiles.select("candidate_id", "n_skills", lit(0).alias("segment"))

    # The block solver, which Spark picks for sparse vectors, fails when there are fewer skill sets than segments.
    column_params = {
        "featuresCol": "direction",
        "weightCol": "weight",
        "predictionCol": "segment",
    }
    stages = [
        fit_vectorizer(examples),
        Normalizer(inputCol="features", outputCol="direction"),
        KMeans(k=n_segments, seed=seed, tol=1e-3, solver="row", **column_params),
    ]
    return (
        Pipeline(stages=stages)
        .fit(examples)
        .transform(profiles)
        .select("candidate_id", "n_skills", "segment")
    )


def _with_skill_tokens(candidates: DataFrame) -> DataFrame:
    return with_skills(candidates).withColumnRenamed("skills", "tokens")
