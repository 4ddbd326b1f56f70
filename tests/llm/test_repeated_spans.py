import hashlib
import itertools
import random

import numpy as np
import pytest

from hirelens.llm import blocks, queries
from hirelens.llm.kernels.deep_shallow import sort_suffixes
from hirelens.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def brute_force(texts: dict, length: int) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        for start in (start for start, window in enumerate(windows) if window in seen):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + length,
                )
            )
        seen.update(windows)
        boundaries = [0, *itertools.chain(*spans), len(data)]
        results[doc_id] = spans, b"".join(
            data[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
        )
    return results


@pytest.mark.parametrize("length", [8, 24, 25, 50, 70])
def test_deep_shallow_sorting_orders_each_bucket(length):
    rng = np.random.default_rng(length)
    data = np.concatenate(
        [
            np.tile(rng.integers(0, 256, period, np.uint8), 3_000 // period)
            for period in (3, 200)
        ]
    )
    data[rng.integers(0, len(data), 90)] ^= np.uint8(1) << rng.integers(
        0, 8, 90, np.uint8
    )
    suffixes = np.arange(len(data) - length)
    bucket_sizes = np.array([1, 2, 3_500, len(data) - length - 3_503])
    order, is_repeat = sort_suffixes(data, suffixes, bucket_sizes, length)

    def get_sort_keys(starts: np.ndarray) -> list:
        return list(
            zip(
                np.repeat(range(4), bucket_sizes),
                (data[start : start + length].tobytes() for start in starts),
            )
        )

    assert sorted(order) == list(suffixes) and get_sort_keys(order) == sorted(
        get_sort_keys(suffixes)
    )
    assert list(is_repeat) == [
        False,
        *(a == b for a, b in itertools.pairwise(get_sort_keys(order))),
    ]


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    passage = generate_text(1, 30)[:60]
    texts = {
        1: passage + passage,
        2: f"[{passage[:50]}]",
        3: f"({passage[:49]})",
        4: passage[:25],
        5: passage[25:],
    }
    actual = collect_by_id(remove_repeated_spans(documents(spark, texts)), "kept")
    assert actual == {doc_id: text.encode() for doc_id, text in texts.items()} | {
        2: b"[]"
    }


@pytest.mark.parametrize(
    ("length", "crowded_from"), [(50, 20_000), (50, 3), (8, 5), (17, 20_000), (100, 4)]
)
def test_overlapping_passages_match_brute_force(spark, length, crowded_from):
    rng = random.Random(length)
    source = generate_text(3, 400, vocabulary=6) + "é" * 80
    starts_by_doc = [[rng.randrange(len(source)) for _ in range(4)] for _ in range(120)]
    texts = {
        n: "".join(source[start : start + rng.randrange(160)] for start in starts)
        for n, starts in enumerate(starts_by_doc)
    }
    result_df = remove_repeated_spans(
        documents(spark, texts), length, block_bytes=3_000, crowded_from=crowded_from
    )
    assert collect_by_id(result_df, "spans", "kept") == brute_force(texts, length)


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_by_id(
        queries.repeated_passages(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force(texts, 50).items()
    }


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_id(
        remove_repeated_spans(make_edge_case_documents(spark)), "spans", "kept"
    ) == brute_force(EDGE_CASE_TEXTS, 50)
    assert collect_by_id(
        remove_repeated_spans(documents(spark, {1: None})), "n_bytes", "spans", "kept"
    ) == {1: (0, [], b"")}
    assert remove_repeated_spans(documents(spark, {})).count() == 0


def test_routing_records_between_block_groups_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_DIRECT_BLOCKS", 4)
    texts = {
        n: f"{generate_text(n % 7, 20)} {generate_text(n, 10)} {generate_text(n % 30, 15)}"
        for n in range(200)
    }
    result_df = remove_repeated_spans(documents(spark, texts), block_bytes=1_000)
    assert collect_by_id(result_df, "spans", "kept") == brute_force(texts, 50)
