import itertools
from fractions import Fraction

import numpy as np

from hirelens.llm import queries
from hirelens.llm.jaccard_join import drop_near_duplicates, similar_groups
from hirelens.llm.kernels.count_tree import (
    CountTree,
    count_vector,
    meets_jaccard_threshold,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def brute_force(texts: dict) -> dict[int, tuple[int, int]]:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        n: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for n, tokens in words.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if 0.75 * len(shingles[a]) <= len(shingles[b]) <= len(shingles[a]) / 0.75
            else 0
        )
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def test_count_tree_candidates_match_linear_scan():
    rng = np.random.default_rng(0)
    threshold = Fraction(3, 4)
    originals = [rng.integers(0, 2**62, rng.integers(5, 300)) for _ in range(60)]
    token_sets = [
        tokens[rng.random(len(tokens)) < 0.9] for tokens in originals for _ in range(10)
    ]
    points = np.stack([count_vector(tokens) for tokens in token_sets])
    sizes = np.array([len(tokens) for tokens in token_sets])
    tree = CountTree(points, sizes)
    for point, size in zip(points, sizes):
        expected = np.flatnonzero(
            meets_jaccard_threshold(
                np.minimum(points, point).sum(axis=1), sizes + size, threshold
            )
        )
        assert (
            sorted(tree.candidates(point, size, threshold)) == list(expected)
            and len(expected) <= 10
        )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(1, 40, 10**9).split()
    # Nested sets of 9, 12, 16 and 22 shingles: each adjacent pair except the last has Jaccard similarity 3/4.
    texts = {
        n: " ".join(words[: size + 4]) for n, size in zip((7, 5, 3, 1), (9, 12, 16, 22))
    }
    actual = collect_by_id(
        similar_groups(documents(spark, texts)), "n_shingles", "component_id"
    )
    assert actual == {7: (9, 3), 5: (12, 3), 3: (16, 3), 1: (22, 1)}


def test_groups_exceeding_cell_size_match_brute_force(spark, as_on_a_cluster):
    original = generate_text(2, 120)
    variants = [apply_random_edits(original, n, 1 + n % 6) for n in range(150)]
    edited_variants = [
        apply_random_edits(text, 1_000 + n, 2) for n, text in enumerate(variants[::3])
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *edited_variants,
                *[variants[0]] * 40,
                *(generate_text(n, 100) for n in range(10, 30)),
            ]
        )
    )
    expected = brute_force(texts)
    assert (
        collect_by_id(
            similar_groups(documents(spark, texts), cell_shingles=6_000),
            "n_shingles",
            "component_id",
        )
        == expected
    )
    assert 30 < len({component for _, component in expected.values()}) < 150


def test_sample_matches_brute_force(spark, sample_dir):
    actual = collect_by_id(
        queries.near_duplicates(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force(read_sample_texts(sample_dir))


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_id(
        similar_groups(make_edge_case_documents(spark)), "n_shingles", "component_id"
    ) == brute_force(EDGE_CASE_TEXTS)
    assert drop_near_duplicates(documents(spark, {})).count() == 0
