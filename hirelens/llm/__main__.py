"""The corpus jobs' command line: `python -m hirelens.llm <job> <inputs> <out_dir> [options]`."""

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hirelens import cli
from hirelens.llm import jobs

PARAMETER_HELP = {
    "documents": "a Parquet table with doc_id and text",
    "benchmark": "a Parquet table with item_id and text",
    "confirmed": "a Parquet table with the doc_id of each document that is known to be toxic",
    "labelled": "a Parquet table with doc_id, text and lang to learn from",
    "pages": "a Parquet table with page_id, url and html",
    "archives": "a folder of .warc or .warc.gz files",
    "out_dir": "the new folder to write to",
    "tokenizer": "a file of the tokenizers library, at a path that every executor has",
    "end_id": "the token id that ends a document",
    "capacity": "the most tokens in a sequence",
    "prior": "the share of all documents that is toxic",
    "min_score": "drop documents from this score on",
    "min_documents": "in how many documents a template must occur",
    "min_length": "the fewest bytes that count as a passage",
    "shingle_words": "the words in a shingle",
    "threshold": "the least Jaccard similarity that links two documents",
    "window_words": "how many consecutive words make a leak",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    description = "Prepare text for language-model training."
    return cli.run(
        cli.build_parser(
            "python -m hirelens.llm",
            description,
            cli.discover_jobs([jobs]),
            PARAMETER_HELP,
        ),
        argv,
        spark,
    )


if __name__ == "__main__":
    sys.exit(main())
