import re
from collections import defaultdict

from hirelens.llm import queries
from hirelens.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def brute_force(texts: dict, rules: TemplateRules) -> dict[int, str]:
    parsed = {}
    docs_by_field = defaultdict(set)
    docs_by_template = defaultdict(set)
    for doc_id, text in texts.items():
        for line_no, line in enumerate((text or "").split("\n")):
            if tokens := line.encode().split():
                masked = [
                    b"<*>" if re.search(rb"\d", token) else token for token in tokens
                ]
                tokens = masked if set(masked) != {b"<*>"} else tokens
                leaf = (len(tokens), *tokens[: rules.leading_tokens])
                parsed[doc_id, line_no] = [
                    (leaf, position, token) for position, token in enumerate(tokens)
                ]
                for field in parsed[doc_id, line_no]:
                    docs_by_field[field].add(doc_id)
    templates = {}
    for line_key, fields in parsed.items():
        max_variable_tokens = (
            max(len(fields) - rules.leading_tokens, 0)
            * (100 - rules.fixed_percent)
            // 100
        )
        min_support = sorted(len(docs_by_field[field]) for field in fields)[
            max_variable_tokens
        ]
        templates[line_key] = tuple(
            field[2] if len(docs_by_field[field]) >= min_support else b"<*>"
            for field in fields
        )
        docs_by_template[templates[line_key]].add(line_key[0])
    dropped = {
        line_key
        for line_key, template in templates.items()
        if len(docs_by_template[template]) >= rules.min_documents
    }
    lines_by_doc = {n: enumerate((text or "").split("\n")) for n, text in texts.items()}
    return {
        n: "\n".join(line for line_no, line in lines if (n, line_no) not in dropped)
        for n, lines in lines_by_doc.items()
    }


def test_masks_variable_fields_with_or_without_digits(spark):
    footer = "Posted by a guest who is not known"
    texts = {
        n: f"Posted by {generate_text(n, 1, 10**6)} in the forum at {n}:30\n{generate_text(n, 20)}\n\n{footer}"
        for n in range(6)
    }
    actual = (
        find_recurring_lines(documents(spark, texts))
        .select("line_no", "template", "n_documents")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, "Posted by <*> in the forum at <*>", 6),
        (3, "Posted by a guest who is not known", 6),
    ]
    cleaned = collect_by_id(
        drop_recurring_lines(documents(spark, texts)), "text", "n_lines", "n_dropped"
    )
    assert cleaned == {n: (generate_text(n, 20) + "\n", 4, 2) for n in texts}


def test_repeats_within_a_document_count_once(spark):
    texts = {1: "all rights reserved\n" * 50, 2: "all  rights reserved\r\nown words"}
    assert (
        collect_by_id(
            drop_recurring_lines(
                documents(spark, texts), TemplateRules(min_documents=3)
            ),
            "text",
        )
        == texts
    )
    cleaned_df = drop_recurring_lines(
        documents(spark, texts), TemplateRules(min_documents=2)
    )
    assert collect_by_id(cleaned_df, "text") == {1: "", 2: "own words"}


def test_drops_template_shared_by_all_documents(spark, as_on_a_cluster):
    texts = {n: f"{generate_text(n, 12)}\nPage {n} of 400" for n in range(400)}
    assert collect_by_id(drop_recurring_lines(documents(spark, texts)), "text") == {
        n: generate_text(n, 12) for n in texts
    }


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_sample_texts(sample_dir), TemplateRules())
    actual = collect_by_id(
        queries.boilerplate_lines(spark, sample_dir), "kept_bytes", "n_dropped"
    )
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        n: len(text.encode()) for n, text in expected.items()
    }
    assert sum(row[1] for row in actual.values()) > 100


def test_handles_edge_cases_and_empty_input(spark):
    rules = TemplateRules(min_documents=2)
    assert collect_by_id(
        drop_recurring_lines(make_edge_case_documents(spark), rules), "text"
    ) == brute_force(EDGE_CASE_TEXTS, rules)
    assert drop_recurring_lines(documents(spark, {})).count() == 0
