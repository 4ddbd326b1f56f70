import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelens.llm import queries
from hirelens.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)

# Made-up words used as placeholders for toxic terms.
INSULTS = ["grawk", "zwürb", "blorf", "kvyx", "drogg", "phrez"]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    insults = {
        n: " ".join(random.Random(n).sample(INSULTS, 3)) for n in range(0, 2_000, 10)
    }
    return {
        n: f"{generate_text(n, 60, 500)} {insults.get(n, '')}" for n in range(2_000)
    }


@pytest.fixture(scope="module")
def model(spark, corpus) -> ToxicityModel:
    positives_df = spark.createDataFrame(
        [(n,) for n in (*range(0, 2_000, 30), 0, None, -7)], "doc_id long"
    )
    return ToxicityModel.fit(
        make_edge_case_documents(spark, corpus),
        positives_df,
        prior=0.1,
        shard_documents=700,
    )


def test_drops_unlabelled_toxic_documents(spark, corpus, model):
    assert collect_by_id(model.drop_toxic(documents(spark, corpus)), "text") == {
        n: corpus[n] for n in corpus if n % 10
    }


def test_score_ignores_case_and_punctuation(spark, model):
    scores = collect_by_id(
        model.score(documents(spark, {1: "grawk zwürb", 2: "“GRAWK!!”—ZWÜRB…"})),
        "score",
    )
    assert scores[1] == scores[2] > 0.5


def test_predicts_held_out_sample_labels(spark, data_dir):
    labels = read_sample_texts(data_dir / "sf0.1", "labels", ("doc_id", "toxic"))
    predictions = collect_by_id(
        queries.toxicity_scores(spark, str(data_dir / "sf0.1")), "held_out", "predicted"
    )
    pairs = [
        (toxic, predictions[doc_id][1])
        for doc_id, toxic in labels.items()
        if predictions[doc_id][0]
    ]
    true_positives, false_negatives, false_positives = map(
        pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        len(predictions) == 10_000
        and false_negatives <= 0.15 * true_positives
        and false_positives <= 0.1 * true_positives
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = read_sample_texts(sample_dir, "labels", ("doc_id", "toxic"))
    flipped_labels = [
        toxic if zlib.crc32(str(doc_id).encode()) % 5 else 1 - toxic
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    before, after = (
        collect_by_id(queries.toxicity_scores(spark, str(path)), "score")
        for path in (sample_dir, tmp_path)
    )
    assert before == after


def test_handles_edge_cases_and_empty_input(spark, model):
    scores = collect_by_id(model.score(make_edge_case_documents(spark)), "score")
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and 0 <= scores[-5] == scores[
        0
    ] == min(scores.values())
    assert max(scores.values()) < 0.5
    empty_df = documents(spark, {})
    assert model.drop_toxic(empty_df).count() == 0
    for train_df, positives_df in (
        (empty_df, empty_df),
        (make_edge_case_documents(spark), make_edge_case_documents(spark)),
    ):
        assert ToxicityModel.fit(train_df, positives_df, 0.5).drop_toxic(
            make_edge_case_documents(spark)
        ).count() == len(EDGE_CASE_TEXTS)
