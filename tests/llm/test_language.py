import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hirelens.llm import queries
from hirelens.llm.language import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def generate_text_in_alphabet(seed: int, letters: str) -> str:
    return generate_text(seed, 40).translate(str.maketrans("aeioulmnst", letters))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a model on two synthetic languages, the second of which uses two scripts."""
    scripts = [
        ("one", "aeioulmnst"),
        ("two", "zkrvpdgyhw"),
        ("two", "абвгдежзик"),
        (None, "αβγδεζηθικ"),
    ] * 30
    texts = {
        n: generate_text_in_alphabet(n, letters)
        for n, (_, letters) in enumerate(scripts)
    } | {-1: None, -2: "42"}
    return LanguageModel.fit(
        documents(spark, texts, lang=[*(lang for lang, _ in scripts), "one", "digits"])
    )


def test_learns_centroids_per_script_and_rejects_unknown_scripts(spark, model):
    scripts = ["aeioulmnst", "zkrvpdgyhw", "абвгдежзик", "αβγδεζηθικ"]
    texts = {
        n: generate_text_in_alphabet(1_000 + n, letters)
        for n, letters in enumerate(scripts)
    }
    assert collect_by_id(model.identify(documents(spark, texts)), "lang") == {
        0: "one",
        1: "two",
        2: "two",
        3: "und",
    }
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = read_sample_texts(sample_dir, columns=("doc_id", "lang"))
    predictions = collect_by_id(
        queries.languages(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    is_correct = [
        lang == labels[doc_id]
        for doc_id, (held_out, lang, _) in predictions.items()
        if held_out
    ]
    assert predictions.keys() == labels.keys() and all(
        0 <= score <= 1 for _, _, score in predictions.values()
    )
    assert len(is_correct) > 250 and sum(is_correct) >= 0.99 * len(is_correct)


def test_handles_edge_cases_and_empty_input(spark, model):
    predictions = collect_by_id(
        model.identify(make_edge_case_documents(spark).withColumn("lang", lit("x"))),
        "nearest_lang",
        "cosine",
    )
    assert (
        predictions.keys() == EDGE_CASE_TEXTS.keys()
        and predictions[2] == predictions[3]
        and predictions[6][0] == "one"
    )
    assert {doc_id for doc_id, row in predictions.items() if row == ("und", 0)} == {
        -5,
        0,
        1,
        10,
    }
    empty_model = LanguageModel.fit(
        documents(spark, {}, lang=pa.array([], pa.string()))
    )
    assert collect_by_id(
        empty_model.identify(documents(spark, {1: "words"})), "lang", "cosine"
    ) == {1: ("und", 0)}
    assert model.identify(documents(spark, {})).count() == 0
