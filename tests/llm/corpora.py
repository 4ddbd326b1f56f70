"""Small synthetic corpora for the tests."""

import os
import random
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hirelens.llm.encoding import Vocabulary
from hirelens.llm.queries import END_ID, TOKENIZER_FILE

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket content cosine digest key lane length n_rows offset payload rank row score sequence_id start "
    "template words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aeioulmnst"))
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "x" + generate_text(rng.random(), 1, 10**9)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], **columns: list
) -> DataFrame:
    ids = pa.array(list(texts), pa.int64())
    values = pa.array(list(texts.values()), pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": values, **columns})
    ).repartition(3)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 40),
    -5: None,
    0: "",
    1: " \t\r\n ",
    2: "one",
    3: "ONE",
    4: "one",
    5: "Straße ΟΔΟΣ İi é é 漢字かな 🙂\x00 x <|endoftext|> <|ENDOFTEXT|> it's 1,024...",
    6: generate_text(2, 30_000),
    7: generate_text(1, 40),
    8: "a" * 5_000,
    9: "a" * 4_000 + "b",
    10: "1234 5678",
    2**63 - 1: generate_text(2, 30_000) + " and more",
}


def make_edge_case_documents(
    spark: SparkSession, texts: Mapping[int, str | None] = EDGE_CASE_TEXTS
) -> DataFrame:
    """Build documents from `texts`, with extra rows and columns that must not affect results.

    Adds duplicate rows, an empty text for an existing id, a null id and conflicting column names.
    """
    rows = [
        *texts.items(),
        *list(texts.items())[:3],
        (list(texts)[-1], ""),
        (None, "no id"),
    ]
    ids, values = zip(*rows)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(values, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(columns | {name: ["x"] * len(rows) for name in CONFLICTING_COLUMNS})
    ).repartition(3)


def collect_by_id(result: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    rows = result.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_sample_texts(
    folder: str, table: str = "documents", columns: tuple[str, str] = ("doc_id", "text")
) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def load_word_vocabulary() -> Vocabulary:
    return Vocabulary.named(TOKENIZER_FILE, END_ID, os.environ["TOKENIZER_DIR"])


def reference_token_ids(
    texts: Mapping[int, str | None], vocabulary: Vocabulary
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encoded = {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False)
        for doc_id in sorted(texts)
    }
    return {
        doc_id: [*encoding.ids, vocabulary.end_id]
        for doc_id, encoding in encoded.items()
    }
