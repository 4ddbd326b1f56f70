import re

import pytest

from hirelens.llm import queries
from hirelens.llm.decontamination import contamination, drop_contaminated
from hirelens.plain_sql import load_sql
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

COLUMNS = ("n_words", "n_hit", "item_ids")


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(texts: dict, items: list[tuple]) -> dict:
    def tokenize_words(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    results = {}
    for doc_id, words in (
        (doc_id, tokenize_words(text)) for doc_id, text in texts.items()
    ):
        spans = [
            (pos, pos + n)
            for n in set(map(len, ngram_index))
            for pos in range(len(words) - n + 1)
        ]
        matched_spans = [
            (begin, end) for begin, end in spans if words[begin:end] in ngram_index
        ]
        item_ids = set().union(
            *(ngram_index[words[begin:end]] for begin, end in matched_spans)
        ) - {None}
        results[doc_id] = (
            len(words),
            len({pos for span in matched_spans for pos in range(*span)}),
            sorted(item_ids),
        )
    return results


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_text(1, 30).split()
    texts = {
        1: "own " + ", ".join(item_words[3:13]).upper(),
        2: " ".join(item_words[3:12]),
    }
    texts[3] = " ".join([*item_words, "own", *item_words[:10]])
    items = make_benchmark(spark, [(7, " ".join(item_words))])
    actual = collect_by_id(
        contamination(documents(spark, texts), items), "n_hit", "spans", "item_ids"
    )
    assert actual == {
        1: (10, [(1, 11)], [7]),
        2: (0, [], []),
        3: (40, [(0, 30), (31, 41)], [7]),
    }
    assert collect_by_id(drop_contaminated(documents(spark, texts), items), "text") == {
        2: texts[2]
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_all_ngrams_when_hashes_tie(spark, as_on_a_cluster, broadcast_bytes):
    texts = {n: generate_text(n, n % 60, vocabulary=2) for n in range(200)}
    items = [
        (n, generate_text(-n - 0.5, length, vocabulary=2))
        for n, length in enumerate([7, 9, 10, 11, 25, 40])
    ]
    result = contamination(
        documents(spark, texts),
        make_benchmark(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_by_id(result, *COLUMNS) == brute_force(texts, items)


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(
        result, load_sql("benchmark_overlap", "hirelens.llm"), sample_dir
    )
    assert result.filter("contaminated").count() > 0


def test_handles_edge_cases_and_empty_input(spark):
    tail = " ".join(EDGE_CASE_TEXTS[6].split()[-12:])
    items = [(1, "One!"), (1, "One!"), (2, None), (3, "..."), (None, "1234"), (4, tail)]
    items += [(5, "STRAßE ΟΔΟΣ"), (6, "οδος")]
    result = contamination(
        make_edge_case_documents(spark), make_benchmark(spark, items)
    )
    assert collect_by_id(result, *COLUMNS) == brute_force(EDGE_CASE_TEXTS, items)
    assert collect_by_id(
        contamination(documents(spark, {1: "a b"}), make_benchmark(spark, [])), *COLUMNS
    ) == {1: (2, 0, [])}
    assert (
        contamination(documents(spark, {}), make_benchmark(spark, items)).count() == 0
    )
