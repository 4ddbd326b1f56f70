"""Joint estimation of candidate strength and interviewer leniency, to make scores comparable across panels.

The model is `score = mean + candidate effect + interviewer effect`, fitted by ridge regression. Given the
interviewer effects, each candidate effect is a shrunken mean of the residuals. Substituting it into the
interviewer equations gives a linear system with one unknown per interviewer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hirelens.functions.text import normalize_string
from hirelens.operators.scorecards import has_valid_score
from hirelens.scale.hot_groups import SaltedRows
from hirelens.scale.linear_system import solve
from hirelens.sources.scratch import materialize, materialize_with_metrics, tidy


@tidy
def leniency_adjusted_scores(
    scorecards: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return each candidate's mean score and `adjusted_score`, the overall mean plus their fitted effect.

    `penalty` is the L2 regularization strength. It acts like that many extra scores at the overall mean for every
    candidate and interviewer.
    """
    score_totals, mean = _aggregate_scores(scorecards)
    n = col("n")
    centered_total = col("total") - col("n") * mean
    baseline_effects = materialize(
        score_totals.groupBy("candidate_id").agg(
            (F.sum(centered_total) / (F.sum(n) + penalty)).alias("effect")
        )
    )
    with (
        SaltedRows(
            score_totals, ["interviewer"], "candidate_id"
        ).laid_out() as by_interviewer,
        SaltedRows(
            score_totals, ["candidate_id"], "interviewer"
        ).laid_out() as by_candidate,
    ):

        def apply_coupling(interviewer_values: DataFrame) -> DataFrame:
            effect = (F.sum(n * col("value")) / (F.sum(n) + penalty)).alias("effect")
            candidate_effects = (
                by_interviewer.join(interviewer_values)
                .groupBy("candidate_id")
                .agg(effect)
            )
            return by_candidate.join(candidate_effects).select(
                "interviewer", (-n * col("effect")).alias("value")
            )

        equations = by_candidate.join(baseline_effects).groupBy("interviewer")
        equations = equations.agg(
            (F.sum(n) + penalty).alias("weight"),
            F.sum(centered_total - n * col("effect")).alias("target"),
        )
        interviewer_effects = solve(
            materialize(equations), "interviewer", apply_coupling, tolerance
        )
        scores = by_interviewer.join(interviewer_effects).groupBy("candidate_id")
        scores = scores.agg(
            F.sum(n).alias("n_scores"),
            (F.sum("total") / F.sum(n)).alias("raw_score"),
            (
                mean + F.sum(centered_total - n * col("value")) / (F.sum(n) + penalty)
            ).alias("adjusted_score"),
        )
        return materialize(scores)


def _aggregate_scores(scorecards: DataFrame) -> tuple[DataFrame, float]:
    """Return the count (`n`) and sum (`total`) of valid scores per candidate and interviewer, and the overall mean."""
    scores = scorecards.filter(has_valid_score()).withColumn(
        "interviewer", normalize_string("interviewer_name")
    )
    score_totals = scores.filter(col("interviewer") != "").groupBy(
        "candidate_id", "interviewer"
    )
    score_totals = score_totals.agg(
        count("*").alias("n"), F.sum("score").alias("total")
    )
    score_totals, metrics = materialize_with_metrics(
        score_totals, mean=F.sum("total") / F.sum("n")
    )
    return score_totals, metrics["mean"] or 0.0
