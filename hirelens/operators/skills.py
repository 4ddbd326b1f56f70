"""Applicant skill analysis: top skills, frequent skill sets and similarity to past hires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, desc, explode, size

from hirelens.frames import top_n_per_group, with_columns_computed_once
from hirelens.functions.text import normalize_string, parse_skills
from hirelens.operators.events import with_stage_flag
from hirelens.scale.frequent_sets import frequent_pairs_and_triples
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.scale.similar_sets import similar_set_for_each
from hirelens.sources.scratch import materialize, tidy
from hirelens.stages import STAGES, StageModel


def with_skills(candidates: DataFrame) -> DataFrame:
    """Add a sorted `skills` array and drop candidates with no skills listed."""
    return with_columns_computed_once(
        candidates, skills=parse_skills("skills_text")
    ).filter(size("skills") > 0)


def top_skills_by_role(
    candidates: DataFrame,
    events: DataFrame,
    top_n: int = 10,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return the most common applicant skills per role, with candidate and hire counts for each."""
    applicants = candidates.select(
        "candidate_id",
        normalize_string("target_role").alias("target_role"),
        "skills_text",
    )
    applicants = with_stage_flag(
        applicants.filter(col("target_role") != ""), events, "hired", stages.hired
    )
    per_skill = applicants.withColumn(
        "skill", explode(parse_skills("skills_text"))
    ).groupBy("target_role", "skill")
    counts = per_skill.agg(
        count("*").alias("n_candidates"), count_if("hired").alias("n_hired")
    )
    top_skills = top_n_per_group(
        counts, ["target_role"], [desc("n_candidates"), "skill"], top_n
    )
    return top_skills.select("target_role", "place", "skill", "n_candidates", "n_hired")


def frequent_skill_sets(
    candidates: DataFrame, min_share: float = 0.005, min_candidates: int = 5
) -> DataFrame:
    """Find frequent skill pairs and triples; `lift` compares their frequency with that expected by chance."""
    baskets = with_skills(candidates).select(col("skills").alias("items"))
    return frequent_pairs_and_triples(baskets, min_share, min_candidates).select(
        array_join("items", ",").alias("skills"),
        size("items").alias("set_size"),
        col("support").alias("n_candidates"),
        "lift",
    )


@tidy
def hired_lookalikes(
    candidates: DataFrame,
    events: DataFrame,
    min_similarity: float = 0.6,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Match non-hired applicants to a hire whose skills have a Jaccard similarity of at least `min_similarity`."""
    flagged = with_stage_flag(
        candidates.select("candidate_id", "skills_text"), events, "hired", stages.hired
    )
    applicants = materialize(
        with_skills(flagged).select(
            "candidate_id", "hired", col("skills").alias("items")
        )
    )
    # Deduplicate identical skill sets so that each is searched once, keyed by its lowest candidate ID.
    skill_sets = materialize(
        applicants.groupBy("hired", "items").agg(F.min("candidate_id").alias("id"))
    )
    query_sets = skill_sets.filter(~col("hired")).drop("hired")
    matches = similar_set_for_each(
        query_sets, skill_sets.filter("hired").drop("hired"), min_similarity
    )
    matched = salted_lookup_join(
        applicants.filter(~col("hired")),
        query_sets.join(matches, "id"),
        ["items"],
        "candidate_id",
    )
    return matched.select(
        "candidate_id", col("match_id").alias("hired_id"), "similarity"
    )
