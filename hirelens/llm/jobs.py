"""Batch jobs that run the corpus operators and write Parquet, token shards or WARC archives.

Jobs that filter or edit documents preserve all columns, so they can be chained.
Every job fails if `out_dir` already exists and returns a short summary of its output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    zeroifnull,
)

from hirelens.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    packing,
    token_shards,
    warc,
)
from hirelens.llm.corpus import replace_texts
from hirelens.llm.encoding import Vocabulary
from hirelens.llm.language import LanguageModel
from hirelens.llm.line_templates import TemplateRules, drop_recurring_lines
from hirelens.llm.repeated_spans import remove_repeated_spans
from hirelens.llm.toxicity import ToxicityModel
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import scratch_scope


def _compute_and_write(
    spark: SparkSession, out_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `compute` to Parquet and read it back.

    Most operators run eagerly, so `out_dir` is checked before calling `compute`.
    """
    if FileSystemClient(spark).exists(out_dir):
        raise FileExistsError(f"{out_dir} exists already")
    with scratch_scope():
        compute().write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def _run_cleaning_job(
    spark: SparkSession,
    documents: str,
    out_dir: str,
    clean: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    input_df = spark.read.parquet(documents)
    output_df = _compute_and_write(spark, out_dir, lambda: clean(input_df))
    return output_df.agg(
        lit(input_df.count()).cast("long").alias("n_read"),
        count("*").alias("n_written"),
    )


def remove_boilerplate(
    spark: SparkSession, documents: str, out_dir: str, min_documents: int = 5
) -> DataFrame:
    """Remove lines that match recurring templates. Deduplicate documents before running this job."""
    rules = TemplateRules(min_documents=min_documents)
    return _run_cleaning_job(
        spark,
        documents,
        out_dir,
        lambda df: replace_texts(df, drop_recurring_lines(df, rules)),
    )


def remove_repeated_passages(
    spark: SparkSession, documents: str, out_dir: str, min_length: int = 50
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Partial UTF-8 characters left by a removal are replaced with U+FFFD.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        text = make_valid_utf8(col("kept").cast("string"))
        return replace_texts(
            df, remove_repeated_spans(df, min_length).withColumn("text", text)
        )

    return _run_cleaning_job(spark, documents, out_dir, deduplicate_passages)


def remove_exact_copies(spark: SparkSession, documents: str, out_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest id in each group."""
    return _run_cleaning_job(
        spark, documents, out_dir, exact_dedup.drop_exact_duplicates
    )


def remove_near_copies(
    spark: SparkSession,
    documents: str,
    out_dir: str,
    shingle_words: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group."""
    return _run_cleaning_job(
        spark,
        documents,
        out_dir,
        lambda df: jaccard_join.drop_near_duplicates(df, shingle_words, threshold),
    )


def remove_benchmark_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    out_dir: str,
    window_words: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that share a window of consecutive words with a benchmark item."""
    benchmark_df = spark.read.parquet(benchmark)
    return _run_cleaning_job(
        spark,
        documents,
        out_dir,
        lambda df: decontamination.drop_contaminated(df, benchmark_df, window_words),
    )


def remove_toxic(
    spark: SparkSession,
    documents: str,
    confirmed: str,
    prior: float,
    out_dir: str,
    min_score: float = 0.5,
) -> DataFrame:
    """Train a classifier on confirmed toxic and unlabelled documents, then drop those scored as toxic."""
    toxic_ids = spark.read.parquet(confirmed)
    return _run_cleaning_job(
        spark,
        documents,
        out_dir,
        lambda df: ToxicityModel.fit(df, toxic_ids, prior).drop_toxic(df, min_score),
    )


def identify_languages(
    spark: SparkSession, documents: str, labelled: str, out_dir: str
) -> DataFrame:
    """Write each document's predicted language, or `und` if no training language is a close match."""
    input_df = spark.read.parquet(documents)
    training_df = spark.read.parquet(labelled)
    predictions = _compute_and_write(
        spark, out_dir, lambda: LanguageModel.fit(training_df).identify(input_df)
    )
    return (
        predictions.groupBy("lang")
        .agg(count("*").alias("n_documents"))
        .orderBy(desc("n_documents"), "lang")
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    out_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents and write packed training sequences with the lengths of the chunks in each."""

    def tokenize_and_pack() -> DataFrame:
        chunks = packing.tokenize_and_split(
            spark.read.parquet(documents), Vocabulary(tokenizer, end_id), capacity
        )
        return packing.build_sequences(packing.pack_pieces(chunks, capacity))

    n_tokens = F.sum(
        aggregate("lengths", lit(0).cast("long"), lambda acc, length: acc + length)
    )
    return _compute_and_write(spark, out_dir, tokenize_and_pack).agg(
        count("*").alias("n_sequences"), zeroifnull(n_tokens).alias("n_tokens")
    )


def write_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, out_dir: str
) -> DataFrame:
    """Tokenize documents and write binary shards ordered by document id."""
    return token_shards.write_token_shards(
        spark.read.parquet(documents), out_dir, Vocabulary(tokenizer, end_id)
    )


def write_archives(spark: SparkSession, pages: str, out_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicating identical payloads."""
    return warc.write_archives(spark.read.parquet(pages), out_dir)


def read_archives(spark: SparkSession, archives: str, out_dir: str) -> DataFrame:
    """Write reassembled WARC records to Parquet, resolving revisit records to their referenced payloads."""
    records = _compute_and_write(
        spark,
        out_dir,
        lambda: warc.resolve_revisits(
            warc.read_archives(spark, archives), "payload", "payload_digest"
        ),
    )
    return records.groupBy("record_type", "status").agg(count("*").alias("n_records"))
