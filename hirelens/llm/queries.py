"""Queries that run each operator on a corpus directory and return one verifiable row per document, page or chunk.

A corpus directory contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`. These queries report
texts and token ids as digests; the underlying operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
)

from hirelens.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    line_templates,
    packing,
    repeated_spans,
    token_shards,
    warc,
)
from hirelens.llm.corpus import read_table
from hirelens.llm.encoding import Vocabulary
from hirelens.llm.language import LanguageModel
from hirelens.llm.toxicity import ToxicityModel
from hirelens.sources.scratch import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or create_scratch_dir(spark, name)}/{name}"


def boilerplate_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of lines matching a recurring template and a digest of the remaining text."""
    cleaned = line_templates.drop_recurring_lines(
        read_table(spark, corpus_dir, "documents")
    )
    kept_bytes = octet_length("text").cast("long").alias("kept_bytes")
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_bytes,
        sha2("text", 256).alias("kept_sha256"),
    )


def token_files(
    spark: SparkSession,
    corpus_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write binary token shards, read them back, and return each document's offset, token count and checksum."""
    shard_dir = _output_folder(spark, out_dir, "tokens")
    vocabulary = Vocabulary.named(TOKENIZER_FILE, END_ID, tokenizer_dir)
    token_shards.write_token_shards(
        read_table(spark, corpus_dir, "documents"), shard_dir, vocabulary
    )
    stored_tokens = token_shards.read_token_shards(spark, shard_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on the positive labels outside the 20% holdout. Negative labels only help estimate the prior."""
    labels = labels.select("doc_id", "toxic").filter(~_in_fold(5, 0))
    n_toxic, n_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    return ToxicityModel.fit(
        documents, labels.filter("toxic = 1"), prior=(n_toxic + 0.5) / (n_labelled + 1)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the `held_out` fold (20%) are reserved for evaluation."""
    documents = read_table(spark, corpus_dir, "documents")
    scores = fit_toxicity(documents, read_table(spark, corpus_dir, "labels")).score(
        documents
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", predicted)


def archived_pages(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as segmented WARC files, read them back, and return each reassembled record's metadata."""
    archive_dir = _output_folder(spark, out_dir, "archives")
    warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    record_metadata = records.drop("payload", "url", "content_type", "declared_digest")
    return warc.resolve_revisits(
        record_metadata, "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
        "n_segments",
        "status",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in an earlier document, and return removal counts and a digest of the rest."""
    return repeated_spans.remove_repeated_spans(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results. Training excludes the `held_out` third."""
    documents = read_table(spark, corpus_dir, "documents")
    predictions = LanguageModel.fit(documents.filter(~_in_fold(3, 1))).identify(
        documents
    )
    prediction_cols = col("nearest_lang").alias("lang_pred"), col("cosine").alias(
        "score"
    )
    return predictions.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), *prediction_cols, "rejected"
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of 4,096 tokens."""
    chunks = packing.tokenize_and_split(
        documents, Vocabulary.named(TOKENIZER_FILE, END_ID, tokenizer_dir)
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents in the corpus."""
    return packing_plan(read_table(spark, corpus_dir, "documents"), tokenizer_dir)


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.find_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, corpus_dir, "documents"))
