import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hirelens.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 25)
TOXIC_IDS = range(100, 400, 10)


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    labels = {
        "doc_id": [*range(100, 300), None],
        "toxic": [*(int(n in TOXIC_IDS) for n in range(100, 300)), None],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [BENCHMARK_ITEM, None]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    # The three made-up words are placeholders for toxic terms.
    texts = {
        n: generate_text(n, 80, 300) + " grawk blorf kvyx" * (n in TOXIC_IDS)
        for n in range(100, 400)
    }
    texts |= {
        500: texts[101],
        501: apply_random_edits(texts[102], 0, 1),
        502: f"{generate_text(502, 50, 300)} {BENCHMARK_ITEM}",
    } | EDGE_CASE_TEXTS
    removed_ids = {
        "toxicity": set(TOXIC_IDS),
        "exact_dedup": {101, -(2**63), -5, 2},
        "near_dedup": {501, 4, 2**63 - 1},
        "decontamination": {502},
        "packing": set(),
    }
    df = make_edge_case_documents(spark, texts)
    expected_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        columns = df.columns
        df = materialize(stage(spark, df, corpus_dir))
        expected_ids = expected_ids - removed_ids[name]
        per_document_df = df.filter("piece = 0") if name == "packing" else df
        assert sorted(
            row.doc_id for row in per_document_df.select("doc_id").collect()
        ) == sorted(expected_ids), name
        assert name == "packing" or df.columns == columns


def test_empty_input_produces_no_pieces(spark, corpus_dir):
    empty_table = pa.schema({"doc_id": pa.int64(), "text": pa.string()}).empty_table()
    pq.write_table(empty_table, f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).count() == 0
