"""Pipeline from raw documents to training sequences: toxicity filtering, deduplication, decontamination, packing.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return the
retained documents with all their columns. Every stage treats null text as empty, drops rows with a null `doc_id`,
deduplicates by id (keeping the greatest text in sort order), and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import decontamination, exact_dedup, jaccard_join, queries
from hirelens.llm.corpus import read_table
from hirelens.sources.scratch import materialize, release, tidy


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the confirmed cases in `labels` and on `docs`, then drop documents scoring >= 0.5."""
    return queries.fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.75)."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's position in a packed sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


@tidy
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        output_df = materialize(stage(docs.sparkSession, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)
