"""Analyses of the talent pool: pay expectations and skills."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import market, skills
from hirelens.sources.store import Store


def pay_vs_market(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare each candidate's pay expectation with the market range for their employer and location.

    Use it before making an offer to identify candidates who expect more than their employer's estimated pay.
    """
    store = Store(spark, store_dir)
    return market.pay_vs_market(store.candidates, store.market)


def market_band_supply(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the local candidates whose pay expectations fall below, within or above each market range.

    This shows how much of the local talent pool a range would attract.
    """
    store = Store(spark, store_dir)
    return market.market_band_supply(store.market, store.candidates)


def top_skills_by_role(
    spark: SparkSession, store_dir: str, places: int = 10
) -> DataFrame:
    """Return the most common applicant skills per role, with the number of hires who have each skill.

    Skills that are common among applicants but rare among hires suggest a misleading job posting.
    """
    store = Store(spark, store_dir)
    return skills.top_skills_by_role(store.candidates, store.events, places)


def frequent_skill_sets(
    spark: SparkSession, store_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find pairs and triples of skills that frequently co-occur among applicants.

    These combinations are common enough to be useful as candidate search terms.
    """
    return skills.frequent_skill_sets(Store(spark, store_dir).candidates, min_share)


def hired_lookalikes(
    spark: SparkSession, store_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Find applicants whose skills are similar to those of a hired candidate.

    They are worth reviewing again, regardless of the role they applied for.
    """
    store = Store(spark, store_dir)
    return skills.hired_lookalikes(store.candidates, store.events, min_similarity)
