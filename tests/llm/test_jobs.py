import inspect

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelens import cli
from hirelens.llm import jobs
from hirelens.llm.__main__ import PARAMETER_HELP, main
from tests.llm.corpora import (
    apply_random_edits,
    reference_token_ids,
    generate_text,
    load_word_vocabulary,
)


@pytest.fixture
def table(tmp_path):
    def write_table(name: str, **columns: list) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, *inputs) -> str:
        assert main([job, *map(str, inputs), str(tmp_path / job)], spark) == 0
        return str(tmp_path / job)

    return run_job


def values(path: str, key_column: str, value_column: str) -> dict:
    return {
        row[key_column]: row[value_column] for row in pq.read_table(path).to_pylist()
    }


def test_every_parameter_has_help():
    parameters = {
        name
        for job in cli.discover_jobs([jobs]).values()
        for name in inspect.signature(job).parameters
    }
    assert parameters - {"spark"} == PARAMETER_HELP.keys()


def test_cleaning_jobs_can_be_chained(table, run):
    base_texts = {n: generate_text(n, 80) for n in range(1, 7)}
    passage = generate_text(50, 30)
    benchmark_text = generate_text(51, 20)
    texts = {
        n: f"{text}\nPosted on day {n} by the editors" for n, text in base_texts.items()
    }
    texts |= {
        0: texts[1],
        7: apply_random_edits(texts[2], 0, 1),
        10: benchmark_text,
        11: None,
    }
    texts |= {8: f"{generate_text(8, 40)} <{passage}>", 9: f"({passage})"}
    path = table(
        "documents",
        row=list(map(str, texts)),
        text=list(texts.values()),
        doc_id=list(texts),
    )
    for job in (
        "remove-exact-copies",
        "remove-near-copies",
        "remove-boilerplate",
        "remove-repeated-passages",
    ):
        path = run(job, path)
    path = run(
        "remove-benchmark-leaks",
        path,
        table("benchmark", item_id=[1], text=[benchmark_text]),
    )
    assert values(path, "row", "text") == {
        str(n): text
        for n, text in (base_texts | {8: texts[8], 9: "()", 11: ""}).items()
    }
    assert pq.read_table(path).column_names == ["row", "text", "doc_id"]


def test_models_train_on_specified_tables(table, run):
    # The three made-up words are placeholders for toxic terms.
    texts = [
        generate_text(n, 40, 300) + " grawk blorf kvyx" * (n % 10 == 0)
        for n in range(300)
    ]
    corpus_path = table("documents", doc_id=list(range(300)), text=texts)
    filtered_path = run(
        "remove-toxic",
        corpus_path,
        table("confirmed", doc_id=list(range(0, 200, 10))),
        0.1,
    )
    assert values(filtered_path, "doc_id", "text") == {
        n: texts[n] for n in range(300) if n % 10
    }
    labelled_path = table(
        "labelled",
        doc_id=[1, 2],
        text=[generate_text(0, 400, 300), "αβγ δεζ"],
        lang=["xx", "el"],
    )
    assert set(
        values(
            run("identify-languages", filtered_path, labelled_path),
            "doc_id",
            "nearest_lang",
        ).values()
    ) == {"xx"}


def test_sequences_and_shards_contain_expected_token_ids(table, run):
    vocabulary = load_word_vocabulary()
    corpus_path = table("documents", doc_id=[1], text=[generate_text(1, 30)])
    ids = reference_token_ids({1: generate_text(1, 30)}, vocabulary)[1]
    inputs = corpus_path, vocabulary.path, vocabulary.end_id
    packed_path = run("pack-sequences", *inputs)
    shards_path = run("write-tokens", *inputs)
    assert list(values(packed_path, "sequence_id", "token_ids").values()) == [
        np.array(ids, "<u4").tobytes()
    ]
    assert np.fromfile(f"{shards_path}/shard-00000.ids", "<u2").tolist() == ids


def test_archive_round_trip_preserves_payloads(table, run):
    pages_path = table(
        "pages",
        page_id=[1, 2, 3],
        url=["urn:a", None, "urn:c"],
        html=["<p>é", "<p>é", None],
    )
    records_path = run("read-archives", run("write-archives", pages_path))
    assert values(records_path, "page_id", "payload") == {
        1: "<p>é".encode(),
        2: "<p>é".encode(),
        3: b"",
    }


def test_rejects_existing_output_path(spark, table, capsys):
    corpus_path = table("documents", doc_id=[1, 2], text=["same", "same"])
    assert main(["remove-exact-copies", corpus_path, corpus_path], spark) == 1
    assert (
        "exists already" in capsys.readouterr().err
        and len(pq.read_table(corpus_path)) == 2
    )
