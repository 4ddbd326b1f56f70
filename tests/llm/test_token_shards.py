import io
import itertools
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm import encoding, queries
from hirelens.llm.encoding import TOKEN_ID, Vocabulary
from hirelens.llm.kernels.elias_fano import EliasFano
from hirelens.llm.token_shards import Shard, read_token_shards, write_token_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    read_sample_texts,
    load_word_vocabulary,
)


def encode_to_id_lists(
    texts: list[str], vocabulary: Vocabulary
) -> dict[int, list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["sliced away", *texts])[1:])
    return dict(
        enumerate(ids[begin:end].tolist() for begin, end in itertools.pairwise(offsets))
    )


def expected_rows(texts: dict) -> dict:
    ids_by_doc = reference_token_ids(texts, load_word_vocabulary())
    starts = itertools.accumulate(map(len, ids_by_doc.values()), initial=0)
    return {
        n: (start, len(ids), np.array(ids, TOKEN_ID).tobytes())
        for (n, ids), start in zip(ids_by_doc.items(), starts)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=400))
def test_elias_fano_round_trip_preserves_values(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(sorted(values), np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))).tolist() == sorted(values)


def test_elias_fano_encodes_boundaries_within_size_bound():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    encoded = EliasFano.of(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < math.log2(1_000) + 2.5
    assert np.array_equal(encoded.select(np.arange(len(boundaries))), boundaries)
    with pytest.raises(IndexError):
        encoded[len(boundaries)]


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file_name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 500)
    vocabulary = Vocabulary.named(file_name, 1)
    rng = np.random.default_rng(0)
    parts = [
        *"aAsSéÉßÿΣσİ'.,!<=1 \n\t\x0b\x1c\x85 ̸́漢🙂\x00",
        "'ll",
        "<|endoftext|>",
        "  ",
        "the",
    ]
    for _ in range(3):
        texts = [
            "".join(parts[i] for i in rng.integers(0, len(parts), n % 40))
            for n in range(1_000)
        ]
        assert encode_to_id_lists(texts, vocabulary) == reference_token_ids(
            dict(enumerate(texts)), vocabulary
        )


def test_shards_store_ids_contiguously_and_support_document_lookup(spark, tmp_path):
    texts = {3 * n: generate_text(n, n % 50) for n in range(200, 0, -1)}
    output_dir = tmp_path / "token shards"
    manifest = write_token_shards(
        documents(spark, texts), str(output_dir), load_word_vocabulary(), n_shards=3
    ).collect()
    ids_by_doc = reference_token_ids(texts, load_word_vocabulary())
    stored_bytes = b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("*.ids"))
    )
    assert len(manifest) == 3 and np.frombuffer(stored_bytes, "<u2").tolist() == list(
        itertools.chain(*ids_by_doc.values())
    )
    shard = Shard(f"file://{output_dir}/{manifest[1].shard}")
    assert (
        shard.document(manifest[1].last_doc_id).tolist()
        == ids_by_doc[manifest[1].last_doc_id]
    )
    with pytest.raises(KeyError):
        shard.document(manifest[1].first_doc_id + 1)
    os.truncate(output_dir / f"{manifest[1].shard}.ids", 10)
    with pytest.raises(ValueError, match="shorter than its index"):
        shard.document(manifest[1].last_doc_id)
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, texts), str(output_dir), load_word_vocabulary()
        )


def test_sample_round_trip_preserves_token_ids(spark, sample_dir):
    expected = {
        n: (*row[:2], zlib.crc32(row[2]))
        for n, row in expected_rows(read_sample_texts(sample_dir)).items()
    }
    assert (
        collect_by_id(
            queries.token_files(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


@pytest.mark.parametrize("n_shards", [1, 40])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, n_shards):
    write_token_shards(
        make_edge_case_documents(spark),
        f"{tmp_path}/odd",
        load_word_vocabulary(),
        n_shards,
    )
    stored_df = read_token_shards(spark, f"{tmp_path}/odd")
    assert collect_by_id(stored_df, "start", "n_tokens", "token_ids") == expected_rows(
        EDGE_CASE_TEXTS
    )
    assert (
        write_token_shards(
            documents(spark, {}), f"{tmp_path}/none", load_word_vocabulary(), n_shards
        ).count()
        == 0
    )
    assert read_token_shards(spark, f"{tmp_path}/none").count() == 0
