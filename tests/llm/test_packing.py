import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hirelens.llm import queries
from hirelens.llm.encoding import TOKEN_ID
from hirelens.llm.kernels.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    reduce_instance,
)
from hirelens.llm.packing import build_sequences, tokenize_and_split, pack_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    read_sample_texts,
    load_word_vocabulary,
)


def length_histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def bin_loads(patterns: list[BinPattern]) -> list[int]:
    return sorted(
        sum(length * n_items for length, n_items in pattern.runs)
        for pattern in patterns
        for _ in range(pattern.n_bins)
    )


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def expected_pieces(texts: dict, capacity: int) -> dict[tuple, bytes]:
    return {
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
        ): np.array(ids[start : start + capacity], TOKEN_ID).tobytes()
        for doc_id, ids in reference_token_ids(texts, load_word_vocabulary()).items()
        for start in range(0, len(ids), capacity)
    }


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= capacity - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    return len(sequence_lengths)


def test_reduction_preserves_optimal_bin_count():
    rng, fixed_item_counts = random.Random(0), set()
    for _ in range(1_500):
        lengths = [
            rng.randint(rng.choice([1, 6, 9]), 24) for _ in range(rng.randint(1, 8))
        ]
        fixed_patterns, remaining_histogram = reduce_instance(
            length_histogram(lengths, 36)
        )
        remaining = np.repeat(np.arange(37), remaining_histogram).tolist()
        assert len(bin_loads(fixed_patterns)) + optimal_bin_count(
            remaining, 36
        ) == optimal_bin_count(lengths, 36)
        assert (
            sum(bin_loads(fixed_patterns)) + sum(remaining) == sum(lengths)
            and max(bin_loads(fixed_patterns), default=0) <= 36
        )
        fixed_item_counts |= {
            sum(n_items for _, n_items in pattern.runs) for pattern in fixed_patterns
        }
    assert fixed_item_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        lengths, loads = [rng.randint(1, rng.choice([8, 50])) for _ in range(200)], []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 50), default=0)
            loads.append(
                (loads.pop(loads.index(best_load)) if best_load else 0) + length
            )
        assert bin_loads(best_fit_decreasing(length_histogram(lengths, 50))) == sorted(
            loads
        )


def test_handles_skewed_lengths_and_column_name_collisions(spark, as_on_a_cluster):
    pieces_df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 7, 1 + id % 61) AS length",
        "'own' AS rank",
        "-1 AS offset",
    )
    packed = pack_pieces(pieces_df, 64).collect()
    assert (
        sorted(piece.doc_id for piece in packed) == list(range(3_000))
        and packed[0].rank == "own"
    )
    assert (
        count_gapless_sequences(packed, 64)
        <= 1.02 * sum(piece.length for piece in packed) / 64
    )
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        pack_pieces(pieces_df, 32)


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(read_sample_texts(sample_dir), 4096)
    assert sorted(piece[:5] for piece in packed) == sorted(
        (*key, zlib.crc32(ids)) for key, ids in expected.items()
    )
    assert (
        count_gapless_sequences(packed, 4096)
        <= math.ceil(sum(piece.length for piece in packed) / 4096) + 1
    )


def test_handles_edge_cases_and_empty_input(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            make_edge_case_documents(spark), load_word_vocabulary(), 512
        ),
        512,
    )
    expected = expected_pieces(EDGE_CASE_TEXTS, 512)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*key, ids) for key, ids in expected.items()
    )
    sequences = build_sequences(packed_df).orderBy("sequence_id").collect()
    assert len(sequences) == count_gapless_sequences(pieces, 512)
    assert b"".join(row.token_ids for row in sequences) == b"".join(
        piece.token_ids for piece in pieces
    )
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, {}), load_word_vocabulary())
        ).count()
        == 0
    )
