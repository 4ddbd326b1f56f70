"""Exact Jaccard similarity self-join on word shingles using count-vector R-trees.

A corpus is too large for one tree, so shingle sets are partitioned into bounded-size cells with one tree each:

1. Compute shingle document frequencies. Similar sets must overlap in their *prefixes*, their rarest shingles.
   Prune sets whose prefix shingles occur nowhere else, and deduplicate identical sets.
2. For each prefix shingle, assign its sets to the *neighbourhood* of the most typical one, co-locating similar sets.
3. Pack small neighbourhoods into shared cells and split large ones into slices. In each cell, query the tree for
   candidate pairs and verify only those not yet connected, so a cell emits fewer edges than it has sets.
4. In each sliced neighbourhood, compare the sets outside the largest component against every slice. No connection is
   missed, and the cost of a very large near-duplicate group is linear in its size.
"""

import math
import string
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelens.llm.blocks import BUNDLE_SCHEMA, DocumentBlocks, DocumentFrequencyCounter
from hirelens.llm.corpus import (
    HOT_KEY_ROW_THRESHOLD,
    skew_join,
    prepare_texts,
    exclude_documents,
)
from hirelens.llm.kernels import arrays
from hirelens.llm.kernels.count_tree import (
    N_GROUPS,
    CountTree,
    count_vector,
    meets_jaccard_threshold,
)
from hirelens.llm.kernels.words import Words, build_translation_table
from hirelens.scale.components import connected_components
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    tidy,
)

CELL_SHINGLES = 500_000

_WORD_TRANSLATION = build_translation_table(string.whitespace, fold_case=True)
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, shared binary, prefix array<long>, digest binary, rank long"
_REPRESENTATIVE_SHARE = 8


@tidy
def similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document becomes a set of 64-bit hashes of shingles
    of `shingle_words` words; a shorter text is one shingle. Two documents share an edge if their Jaccard similarity
    is at least `threshold`, compared using integer arithmetic. Texts that are null or have no words match nothing.
    Rows with a null id are dropped, duplicate ids resolve to the maximum text, and other columns are ignored.
    `cell_shingles` controls partitioning and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    blocks = DocumentBlocks(prepare_texts(documents))
    kernels = _JaccardKernels(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        DocumentFrequencyCounter(blocks.post, tag=np.uint32),
    )
    frequencies = blocks.reduce(
        blocks.map(kernels.report_shingles, BUNDLE_SCHEMA), kernels.census.tally
    )
    shingle_sets = materialize(
        blocks.map(kernels.describe_sets, _SHINGLE_SET_SCHEMA, frequencies)
    )
    candidate_sets = shingle_sets.filter(isnotnull("digest"))

    canonical_ids = candidate_sets.groupBy("digest").agg(F.min("doc_id").alias("b"))
    duplicate_edges = skew_join(
        candidate_sets.select(col("doc_id").alias("a"), "digest"),
        canonical_ids,
        "digest",
        "a",
    )
    duplicate_edges = materialize(duplicate_edges.select("a", "b"))
    distinct_sets = candidate_sets.join(
        duplicate_edges.filter("a = b").select(col("a").alias("doc_id")),
        "doc_id",
        "left_semi",
    )

    def find_edges(cells: DataFrame) -> DataFrame:
        cell_sets = cells.join(
            candidate_sets.select("doc_id", "n_shingles", "shared"), "doc_id"
        )
        return cell_sets.groupBy("cell").applyInArrow(
            lambda cell: kernels.link(cell), "a long, b long"
        )

    neighbourhoods = _CandidateCells(distinct_sets, cell_shingles)
    components = connected_components(
        find_edges(neighbourhoods.first_cells()).unionByName(duplicate_edges)
    )
    if neighbourhoods.any_sliced:
        new_edges, n_new_edges = materialize_with_count(
            find_edges(neighbourhoods.cells_for_strays(components))
        )
        if n_new_edges:
            components = connected_components(
                components.select("node", "component").toDF("a", "b").union(new_edges)
            )

    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = skew_join(components, min_ids, "component", "node").withColumnRenamed(
        "node", "doc_id"
    )
    labelled = shingle_sets.select("doc_id", "n_shingles").join(
        labels, "doc_id", "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each `similar_groups` component, preserving all columns."""
    return exclude_documents(
        documents,
        similar_groups(documents, shingle_words, threshold).filter(
            "doc_id != component_id"
        ),
    )


def _assign_slice(n_slices_col: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(n_slices_col))


def _all_slices(n_slices_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(n_slices_col) - 1)


class _CandidateCells:
    """Assigns sets to cells for comparison, as rows of `cell`, `doc_id`, current `component` and a `probes` flag."""

    def __init__(self, shingle_sets: DataFrame, cell_shingles: int):
        self._cell_shingles = cell_shingles
        weight = (col("n_shingles") + N_GROUPS).alias("weight")
        entries = materialize(shingle_sets.select("doc_id", "rank", weight, "prefix"))
        entries = entries.withColumn("shingle", explode("prefix")).drop("prefix")
        centres = entries.groupBy("shingle").agg(
            F.min("rank").alias("centre"), count("*").alias("n_sets")
        )
        members = skew_join(entries, centres.filter("n_sets > 1"), "shingle", "doc_id")
        members = members.select("centre", "doc_id", "rank", "weight").distinct()
        self._members, metrics = materialize_with_metrics(
            members, weight=F.sum("weight")
        )
        self._n_cells = max(1, math.ceil((metrics["weight"] or 0) / cell_shingles))
        slice_counts = self._members.groupBy("centre").agg(
            self._slices_for(F.sum("weight")).alias("n_slices")
        )
        self._sliced, n_sliced = materialize_with_count(
            slice_counts.filter("n_slices > 1")
        )
        self.any_sliced = n_sliced > 0
        self._hot = (
            HotGroups.find(self._members, ["centre"], HOT_KEY_ROW_THRESHOLD)
            if n_sliced
            else HotGroups({})
        )

    def _slices_for(self, weight: Column) -> Column:
        return ceil(weight / self._cell_shingles)

    def _with(
        self, members: DataFrame, centre_lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return salted_lookup_join(
            members, centre_lookup, ["centre"], "doc_id", how, self._hot
        )

    def first_cells(self) -> DataFrame:
        """Build first-pass cells by assigning each set to one slice.

        To connect the slices, replicate the centre to all of them and a sample of sets to a second one.
        """
        members = self._with(self._members, self._sliced, "left").fillna(
            1, ["n_slices"]
        )
        is_representative = pmod(F.hash("doc_id"), lit(_REPRESENTATIVE_SHARE)) == 0
        slices = (
            when(col("rank") == col("centre"), _all_slices("n_slices"))
            .when(
                is_representative,
                array(_assign_slice("n_slices", 0), _assign_slice("n_slices", 1)),
            )
            .otherwise(array(_assign_slice("n_slices", 0)))
        )
        cell = pmod(
            xxhash64("centre") % self._n_cells + col("slice"), lit(self._n_cells)
        )
        cells = (
            members.withColumn("slice", explode(slices))
            .select(cell.alias("cell"), "doc_id")
            .distinct()
        )
        return cells.withColumns({"component": col("doc_id"), "probes": lit(True)})

    def cells_for_strays(self, components: DataFrame) -> DataFrame:
        """Build second-pass cells for the sets outside their neighbourhood's largest component.

        Each cell pairs one slice of those sets with one slice of the full neighbourhood.
        """
        members = self._with(self._members, self._sliced).join(
            components, col("doc_id") == col("node"), "left"
        )
        members = materialize(
            members.withColumn("component", coalesce("component", "doc_id"))
        )
        weights = members.groupBy("centre", "component").agg(
            F.sum("weight").alias("weight")
        )
        centre_stats = weights.groupBy("centre").agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            self._slices_for(F.sum("weight") - F.max("weight")).alias("n_stray_slices"),
        )
        members = self._with(members, centre_stats.filter("n_stray_slices > 0"))

        def assign_cell(
            probe_slice: Column, index_slice: Column, is_probe: bool
        ) -> Column:
            return struct(
                xxhash64("centre", probe_slice, index_slice).alias("cell"),
                lit(is_probe).alias("probes"),
            )

        index_cells = transform(
            _all_slices("n_stray_slices"),
            lambda i: assign_cell(i, _assign_slice("n_slices", 0), False),
        )
        probe_cells = transform(
            _all_slices("n_slices"),
            lambda i: assign_cell(_assign_slice("n_stray_slices", 1), i, True),
        )
        assignments = when(col("component") == col("largest"), index_cells).otherwise(
            concat(index_cells, probe_cells)
        )
        return members.select("doc_id", "component", inline(assignments))


@dataclass(frozen=True)
class _JaccardKernels:
    shingle_words: int
    threshold: Fraction
    census: DocumentFrequencyCounter

    def _shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened shingle hashes and per-text offsets."""
        words = Words.of(texts, _WORD_TRANSLATION)
        padding = self.shingle_words - 1
        n_words = np.diff(words.offsets)
        padded_offsets = arrays.lengths_to_offsets(n_words + padding)
        padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        padded_hashes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
        hashes = padded_hashes[: padded_offsets[-1]].copy()
        for shift in range(1, self.shingle_words):
            hashes *= arrays.ODD_MULTIPLIER
            hashes += padded_hashes[shift : shift + padded_offsets[-1]]
        counts = np.maximum(n_words - padding, np.minimum(n_words, 1))
        return arrays.mix64(
            hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
        ), arrays.lengths_to_offsets(counts)

    def report_shingles(self, block_id: int, documents: pa.Table) -> pa.Table:
        return self.census.report(block_id, *self._shingles(documents["text"]))

    def describe_sets(
        self, _: int, documents: pa.Table, frequencies: pa.Table
    ) -> pa.Table:
        """Return each set's size, plus the shared shingles, prefix, digest and rank of sets that could have a match."""
        shingles, offsets = arrays.sorted_unique_per_row(
            *self._shingles(documents["text"])
        )
        doc_freqs = self.census.look_up(frequencies, shingles)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        overlap_slack = (
            np.diff(arrays.lengths_to_offsets(doc_freqs > 0)[offsets]) - min_overlap
        )
        shared, prefixes, digests, ranks = ([None] * len(sizes) for _ in range(4))
        for row in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)):
            doc_shingles = shingles[offsets[row] : offsets[row + 1]]
            counts = doc_freqs[offsets[row] : offsets[row + 1]]
            shared_shingles = doc_shingles[counts > 0].view(np.int64)
            shared[row], digests[row] = (
                shared_shingles.tobytes(),
                xxhash.xxh3_128_digest(doc_shingles),
            )
            prefixes[row] = shared_shingles[
                np.argsort(counts[counts > 0], kind="stable")[: overlap_slack[row] + 1]
            ]
            # Rank the set with the fewest rare shingles first: among many edited copies, it is the original.
            rarity = np.mean(1 / np.maximum(counts, 1))
            ranks[row] = int(rarity * (1 << 22)) << 40 | int.from_bytes(
                digests[row][:5]
            )
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_shingles": sizes,
                "shared": pa.array(shared, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "digest": pa.array(digests, pa.binary()),
                "rank": pa.array(ranks, pa.int64()),
            }
        )

    def link(self, cell: pa.Table) -> pa.Table:
        """Merge a cell's components by set similarity and return edges to each merged component's smallest label."""
        shingle_sets = [
            np.frombuffer(shared, np.uint64) for shared in cell["shared"].to_pylist()
        ]
        vectors = np.stack([count_vector(shingles) for shingles in shingle_sets])
        sizes = cell["n_shingles"].to_numpy()
        tree = CountTree(vectors, sizes)
        initial_labels = cell["component"].to_numpy()
        labels = initial_labels.copy()
        for probe in np.flatnonzero(cell["probes"].to_numpy()):
            candidates = tree.candidates(vectors[probe], sizes[probe], self.threshold)
            while len(candidates := candidates[labels[candidates] != labels[probe]]):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = np.count_nonzero(
                    arrays.find_sorted_indices(
                        shingle_sets[candidate], shingle_sets[probe]
                    )
                    >= 0
                )
                if meets_jaccard_threshold(
                    overlap, sizes[probe] + sizes[candidate], self.threshold
                ):
                    labels[labels == max(labels[probe], labels[candidate])] = min(
                        labels[probe], labels[candidate]
                    )
        edges = np.unique(
            np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})
