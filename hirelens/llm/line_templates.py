"""Boilerplate line removal using a fixed-depth template tree, including lines with variable fields.

As in Drain (He et al., 2017), each line is routed to a leaf by its token count and then its leading tokens, and
tokens containing a digit are masked as wildcards. Drain then clusters each leaf's lines sequentially. This module
instead computes the document frequency of each (position, token) pair within a leaf. A line's highest-support tokens
stay fixed and the rest become wildcards. As a result, templates do not depend on row order, and a skewed leaf is
never collected into a single task.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnull,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from hirelens.frames import with_columns_computed_once
from hirelens.llm.blocks import BUNDLE_SCHEMA, DocumentBlocks, DocumentFrequencyCounter
from hirelens.llm.corpus import skew_join, prepare_texts
from hirelens.llm.kernels.arrays import (
    ODD_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from hirelens.llm.kernels.words import Words, build_translation_table
from hirelens.sources.scratch import materialize, tidy

WILDCARD = "<*>"

_TOKEN_TRANSLATION = build_translation_table(string.whitespace, fold_case=False)


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting templates from lines.

    `leading_tokens` is the tree depth below the token count level. At least `fixed_percent` percent of the remaining
    tokens stay fixed. A template is recurring if it appears in at least `min_documents` documents.
    """

    leading_tokens: int = 2
    fixed_percent: int = 70
    min_documents: int = 5


class _TokenizedLines:
    """The non-blank lines of a block, tokenized and assigned to template tree leaves."""

    def __init__(self, texts: pa.ChunkedArray, rules: TemplateRules):
        self.words = words = Words.of(texts, _TOKEN_TRANSLATION)
        line_starts = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        first_lines = np.searchsorted(line_starts, words.text_starts)
        token_offsets = np.searchsorted(words.starts, line_starts)
        non_blank = np.flatnonzero(np.diff(token_offsets))
        self.documents = np.searchsorted(first_lines, non_blank, side="right") - 1
        self.numbers = non_blank - first_lines[self.documents]
        self.first_tokens = token_offsets[non_blank]
        self.lengths = np.diff(token_offsets)[non_blank]

        self.masked = np.zeros(len(words.starts), bool)
        digit_offsets = np.flatnonzero(words.data - np.uint8(ord("0")) < 10)
        self.masked[np.searchsorted(words.starts, digit_offsets, side="right") - 1] = (
            True
        )
        self.masked &= np.repeat(
            ~np.logical_and.reduceat(self.masked, self.first_tokens), self.lengths
        )
        self._tokens = np.where(self.masked, np.uint64(0), words.hashes)

        self.leaves = mix64(self.lengths.astype(np.uint64))
        for level in range(rules.leading_tokens):
            self.leaves = mix64(
                self.leaves
                + self._tokens[self.first_tokens + np.minimum(level, self.lengths - 1)]
            )

    def fields(
        self, lines: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and (leaf, position, token) hash keys of the first `lengths` tokens of each given line."""
        tokens = concat_ranges(self.first_tokens[lines], lengths)
        positions = (tokens - np.repeat(self.first_tokens[lines], lengths)).astype(
            np.uint64
        )
        return tokens, mix64(
            np.repeat(self.leaves[lines], lengths)
            + positions * ODD_MULTIPLIER
            + self._tokens[tokens]
        )

    def template(self, line: int, is_variable: np.ndarray) -> bytes:
        span = slice(
            self.first_tokens[line], self.first_tokens[line] + self.lengths[line]
        )
        tokens = (
            self.words.data[
                self.words.starts[span.start] : self.words.ends[span.stop - 1]
            ]
            .tobytes()
            .split()
        )
        for position in np.flatnonzero(is_variable[span]):
            tokens[position] = WILDCARD.encode()
        return b" ".join(tokens)


def _find_candidate_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the template of each line whose fixed tokens all meet the minimum document frequency in its leaf."""
    blocks = DocumentBlocks(texts)
    counter = DocumentFrequencyCounter(blocks.post, rules.min_documents)

    def emit_leaf_keys(block_id: int, documents: pa.Table) -> pa.Table:
        lines = _TokenizedLines(documents["text"], rules)
        return counter.report(
            block_id,
            lines.leaves,
            np.searchsorted(lines.first_tokens, lines.words.offsets),
        )

    def emit_field_keys(
        block_id: int, documents: pa.Table, leaf_counts: pa.Table
    ) -> pa.Table:
        lines = _TokenizedLines(documents["text"], rules)
        candidates = np.flatnonzero(counter.look_up(leaf_counts, lines.leaves))
        tokens, field_keys = lines.fields(candidates, lines.lengths[candidates])
        return counter.report(
            block_id, field_keys, np.searchsorted(tokens, lines.words.offsets)
        )

    def extract_templates(
        _: int, documents: pa.Table, field_counts: pa.Table
    ) -> pa.Table:
        lines = _TokenizedLines(documents["text"], rules)
        _, first_field_keys = lines.fields(
            np.arange(len(lines.lengths)), np.ones_like(lines.lengths)
        )
        candidates = np.flatnonzero(counter.look_up(field_counts, first_field_keys))
        lengths = lines.lengths[candidates]
        tokens, field_keys = lines.fields(candidates, lengths)
        support = counter.look_up(field_counts, field_keys)
        max_variable = (
            np.maximum(lengths - rules.leading_tokens, 0)
            * (100 - rules.fixed_percent)
            // 100
        )
        min_support = support[np.lexsort((support, lengths_to_row_indices(lengths)))][
            lengths_to_offsets(lengths)[:-1] + max_variable
        ]
        is_variable = lines.masked.copy()
        is_variable[tokens] |= support < np.repeat(min_support, lengths)
        candidates = candidates[min_support > 0]
        return pa.table(
            {
                "doc_id": documents["doc_id"].take(lines.documents[candidates]),
                "line_no": lines.numbers[candidates].astype(np.int32),
                "template": pa.array(
                    [lines.template(line, is_variable) for line in candidates],
                    pa.string(),
                ),
            }
        )

    leaf_counts = blocks.reduce(
        blocks.map(emit_leaf_keys, BUNDLE_SCHEMA), counter.tally
    )
    field_counts = blocks.reduce(
        blocks.map(emit_field_keys, BUNDLE_SCHEMA, leaf_counts), counter.tally
    )
    return blocks.map(
        extract_templates, "doc_id long, line_no int, template string", field_counts
    )


@tidy
def _find_recurring_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    if rules.leading_tokens < 1 or not 0 <= rules.fixed_percent <= 100:
        raise ValueError(
            "a template needs a leading token, and fixed_percent must be from 0 to 100"
        )
    lines = materialize(_find_candidate_lines(texts, rules))
    templates = lines.groupBy("template").agg(
        count_distinct("doc_id").alias("n_documents")
    )
    recurring = skew_join(
        lines,
        templates.filter(col("n_documents") >= rules.min_documents),
        "template",
        "doc_id",
    )
    return recurring.select("doc_id", "line_no", "template", "n_documents")


def find_recurring_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return `doc_id`, zero-based `line_no`, `template` and `n_documents` for each line with a recurring template."""
    return _find_recurring_lines(prepare_texts(documents), rules)


def drop_recurring_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove lines with recurring templates. Return each document's cleaned `text`, original `n_lines` and `n_dropped`.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are kept, and digit masking is skipped
    for lines where every token contains a digit. Repeats within a document count once. All occurrences of a recurring
    template are removed, including the first, so deduplicate whole documents beforehand. Tokens with equal support
    are treated alike, as all fixed or all variable. Null or empty text yields an empty text with zero lines. Rows with
    a null `doc_id` are dropped, rows are deduplicated by `doc_id` keeping the maximum `text`, and other columns are
    ignored.
    """
    texts = prepare_texts(documents)
    dropped = (
        _find_recurring_lines(texts, rules)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("dropped"))
    )
    joined = with_columns_computed_once(
        texts.join(dropped, "doc_id", "left"), lines=split("text", "\n")
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return joined.select(
        "doc_id",
        when(isnull("dropped"), col("text")).otherwise(cleaned_text).alias("text"),
        when(col("text") == "", 0)
        .otherwise(size("lines"))
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
