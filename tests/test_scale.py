"""Tests comparing the skew-safe operators with brute-force results on random inputs with a hot key."""

import itertools
import math
import random
from collections import Counter

import numpy
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hirelens.scale.components import connected_components
from hirelens.scale.frequent_sets import frequent_pairs_and_triples
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join, salt_bucket_count
from hirelens.scale.percentiles import exact_percentiles
from hirelens.scale.similar_sets import (
    build_bucketing_levels,
    crowded_pairs,
    offered_pairs,
    similar_set_for_each,
)
from hirelens.scale.timeline import (
    Timeline,
    as_of_join,
    group_total,
    max_before,
    next_row,
    previous_row,
    running_sum,
)
from tests.rows import create_df_from_ddl, collect_tuples
from tests.traffic import measure_shuffle_records

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third on key 0 (mostly at one time value), a tenth on null, and the rest on small keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 7 != 0, row_id % 4_001)
    time = when(row_id % 4 == 0, pmod(F.hash(row_id), lit(50))).otherwise(25)
    return spark.range(30_000).select(
        row_id,
        key.alias("key"),
        time.alias("time"),
        (F.hash(row_id) % 9).alias("value"),
    )


def get_largest_partition_share(df) -> float:
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join_across_key_types(spark, skewed, how):
    lookup_df = spark.range(0, 4_001, 2).select(
        col("id").cast("int").alias("key"), F.hash("id").alias("detail")
    )
    assert Counter(
        salted_lookup_join(skewed, lookup_df, ["key"], "id", how).collect()
    ) == Counter(skewed.join(lookup_df, "key", how).collect())


def test_joins_and_windows_spread_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(4_001).select(
        col("id").alias("key"), F.hash("id").alias("detail")
    )
    assert get_largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_share(
            salted_lookup_join(skewed, lookup_df, ["key"], "id", "left")
        )
        < 0.2
    )
    windowed_df = Timeline.of(skewed, ["key"], ["time", "id"]).annotate(
        skewed, total=running_sum("value")
    )
    assert get_largest_partition_share(windowed_df) < 0.2


def test_salt_count_is_bounded_with_many_hot_groups(spark):
    df = spark.range(20_000).select((col("id") % 500).alias("key"))
    hot_groups = HotGroups.find(df, ["key"])
    n_extra_copies = (
        df.distinct()
        .agg(F.sum(hot_groups.share_of(salt_bucket_count(spark), ["key"]) - 1))
        .first()[0]
    )
    assert len(hot_groups.sizes) == salt_bucket_count(spark)
    assert n_extra_copies <= 2 * salt_bucket_count(spark)


def test_sliced_windows_match_standard_windows(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "*",
        lag(struct("id")).over(window),
        lead(struct("id")).over(window),
        F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    actual_df = Timeline.of(skewed, ["key"], ["time", "id"]).annotate(
        skewed,
        before=previous_row("id"),
        after=next_row("id"),
        highest=max_before("id"),
        so_far=running_sum("value"),
        total=group_total("value"),
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_as_of_join_finds_latest_entry_and_breaks_ties_by_greatest_payload(spark):
    rng = random.Random(0)
    rows, history = (
        [(rng.choice((0, 0, n % 40)), rng.randrange(60), n) for n in range(400)]
        for _ in range(2)
    )
    query_df = create_df_from_ddl(spark, "key long, at long, n long", rows)
    history_df = create_df_from_ddl(spark, "key long, at long, m long", history)
    expected = [
        (
            key,
            as_of,
            n,
            max(
                (
                    entry[1:]
                    for entry in history
                    if entry[0] == key and entry[1] <= as_of
                ),
                default=None,
            ),
        )
        for key, as_of, n in rows
    ]
    assert sorted(
        collect_tuples(as_of_join(query_df, history_df, ["key"], "at", "n"))
    ) == sorted(expected)


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        0: [rng.choice((7, rng.randint(-500_000, 900_000))) for _ in range(999)],
        1: [5],
        2: [-3, 4],
    }
    df = create_df_from_ddl(
        spark,
        "key long, value long",
        [(key, value) for key in groups for value in groups[key]],
    )
    quantiles = {"low": 0.0, "quarter": 0.25, "median": 0.5, "tail": 0.99, "high": 1.0}
    actual = {
        key: stats
        for key, *stats in exact_percentiles(df, ["key"], "value", quantiles).collect()
    }
    for key, values in groups.items():
        percentiles = numpy.quantile(values, list(quantiles.values()))
        assert actual[key] == pytest.approx(
            [len(values), numpy.mean(values), *percentiles]
        )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge[:2]).union(
            *(component_by_node.get(node, ()) for node in edge[:2])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {component for component in component_by_node.values() if len(component) > 1}


def find_closest_matches(edges) -> dict:
    return {
        text: (distance, matched_text)
        for distance, matched_text, text in sorted(
            (edge[::-1] for edge in edges), reverse=True
        )
    }


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain_edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    star_edges = [(1_000, leaf) for leaf in range(400, 500)]
    random_edges = [tuple(rng.choices(range(2_000, 2_300), k=2)) for _ in range(150)]
    edges = [*chain_edges, *star_edges, *random_edges, (-5, -5)]
    actual = collect_tuples(
        connected_components(create_df_from_ddl(spark, "a long, b long", edges))
    )
    assert find_connected_components(actual) == find_connected_components(edges)
    assert len(actual) == sum(map(len, find_connected_components(edges)))
    assert len({component for _, component in actual}) == len(
        find_connected_components(edges)
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(0)
    items = [f"skill {n:02d}" for n in range(40)]
    baskets = [
        sorted(set(rng.choices(items, range(40, 0, -1), k=7))) for _ in range(400)
    ] + [items] * 3
    counts = Counter(
        itemset
        for basket in baskets
        for n in (1, 2, 3)
        for itemset in itertools.combinations(basket, n)
    )
    actual = frequent_pairs_and_triples(
        create_df_from_ddl(spark, "items array<string>", zip(baskets)), 0.02, 5
    ).collect()
    assert {tuple(row["items"]): row.support for row in actual} == {
        itemset: count
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 9
    }
    for itemset, support, lift in actual:
        independent_probability = math.prod(
            counts[item,] / len(baskets) for item in itemset
        )
        assert lift == pytest.approx(support / len(baskets) / independent_probability)


def test_similarity_search_is_exact_for_small_sets_and_has_high_recall_for_large_sets(
    spark,
):
    rng = random.Random(0)
    reference_sets = {
        n: set(rng.sample(range(90), rng.choice((1, 3, 5, 8, 10, 11, 14, 40))))
        for n in range(120)
    }
    query_sets = {
        n: reference_sets[n % 120] ^ set(rng.sample(range(90), rng.randrange(5))) or {0}
        for n in range(360)
    }
    input_dfs = (
        create_df_from_ddl(
            spark,
            "id long, items array<string>",
            [(n, sorted(map(str, items))) for n, items in sets.items()],
        )
        for sets in (query_sets, reference_sets)
    )
    matches = {row.id: row for row in similar_set_for_each(*input_dfs, 0.6).collect()}

    def jaccard_similarity(left: set, right: set) -> float:
        return len(left & right) / len(left | right)

    max_similarity = {
        n: max(jaccard_similarity(items, other) for other in reference_sets.values())
        for n, items in query_sets.items()
    }
    matchable_ids = {n for n in query_sets if max_similarity[n] >= 0.6}
    assert all(
        0.6
        <= row.similarity
        == jaccard_similarity(query_sets[n], reference_sets[row.match_id])
        for n, row in matches.items()
    )
    assert all(
        matches[n].similarity == max_similarity[n]
        for n in matchable_ids
        if len(query_sets[n]) <= 6 or max_similarity[n] == 1
    )
    assert len(matches) >= 0.97 * len(matchable_ids)


def test_candidate_pairs_scale_linearly_for_sets_just_below_threshold(spark):
    def create_overlapping_sets_df(first_id: int, count: int):
        """Create sets where every pair has a Jaccard similarity of 10/18."""
        items_expr = (
            "array_sort(concat(sequence(-10L, -1L), sequence(4 * id, 4 * id + 3)))"
        )
        return spark.range(first_id, first_id + count).selectExpr(
            "id", f"{items_expr} AS items"
        )

    def count_candidate_pairs(count: int) -> int:
        input_dfs = create_overlapping_sets_df(0, count), create_overlapping_sets_df(
            count, count
        )
        n_bucket_pairs = sum(
            offered_pairs(*input_dfs, level, 0.6).count()
            for level in build_bucketing_levels(0.6)
        )
        return (
            n_bucket_pairs
            + crowded_pairs(*input_dfs, build_bucketing_levels(0.6)[-1], 0.6).count()
        )

    assert count_candidate_pairs(4_000) <= 4.5 * count_candidate_pairs(1_000)
    matches_df = similar_set_for_each(
        create_overlapping_sets_df(0, 1_001),
        create_overlapping_sets_df(1_000, 1_000),
        0.6,
    )
    assert collect_tuples(matches_df, "id", "match_id", "similarity") == [
        (1_000, 1_000, 1.0)
    ]


def test_finds_match_in_buckets_dominated_by_smaller_sets(spark, monkeypatch):
    monkeypatch.setattr("hirelens.scale.similar_sets._SETS_PER_PIECE", 50)
    query_sets, reference_sets = [], []
    for base_id in range(0, 80_000, 10_000):
        query_items = list(range(base_id, base_id + 6))
        query_sets.append((base_id, query_items))
        reference_sets.append((base_id, list(range(base_id, base_id + 10))))
        # These have 5/9 similarity to the query set, just below the threshold, and are smaller than its only match.
        for n in range(base_id + 10, base_id + 1_210, 3):
            reference_sets.append(
                (
                    n,
                    [
                        *(
                            item
                            for item in query_items
                            if item != query_items[n // 3 % 6]
                        ),
                        n,
                        n + 1,
                        n + 2,
                    ],
                )
            )
    input_dfs = (
        create_df_from_ddl(spark, "id long, items array<long>", sets)
        for sets in (query_sets, reference_sets)
    )
    matches_df = similar_set_for_each(*input_dfs, 0.6)
    assert sorted(collect_tuples(matches_df, "id", "match_id", "similarity")) == [
        (n, n, 0.6) for n, _ in query_sets
    ]


def create_random_sets_df(spark, count: int, n_items: int, sizes: tuple[int, ...]):
    rng = random.Random(count)
    sets = {
        tuple(sorted(map(str, rng.sample(range(n_items), rng.choice(sizes)))))
        for _ in range(count)
    }
    return create_df_from_ddl(
        spark, "id long, items array<string>", list(enumerate(map(list, sorted(sets))))
    )


def test_sets_are_shuffled_once_per_item_not_per_bucket(spark):
    query_df, reference_df = (
        create_random_sets_df(spark, count, 200, (4,)) for count in (4_000, 40)
    )
    n_shuffle_records = measure_shuffle_records(
        spark, lambda: similar_set_for_each(query_df, reference_df, 0.6)
    )
    # An unmatched set goes through three search passes of 26 buckets each.
    assert 0 < n_shuffle_records <= 35 * 4_000


def test_matches_are_independent_of_frequent_item_partitioning(spark, monkeypatch):
    input_dfs = [
        create_random_sets_df(spark, count, 20, (3, 6, 8, 9)) for count in (900, 600)
    ]
    expected = sorted(collect_tuples(similar_set_for_each(*input_dfs, 0.6)))
    monkeypatch.setattr("hirelens.scale.similar_sets._SETS_PER_PIECE", 50)
    monkeypatch.setattr("hirelens.scale.similar_sets._SEEKING_PER_PIECE", 20)
    assert (
        sorted(collect_tuples(similar_set_for_each(*input_dfs, 0.6))) == expected
        and len(expected) > 300
    )


def test_hash_collision_does_not_cause_false_match(spark):
    def create_singleton_set_df(item_expr: str):
        return spark.range(1).selectExpr("id", f"array({item_expr}) AS items")

    query_df = create_singleton_set_df("array(1, NULL)")
    reference_df = create_singleton_set_df("array(NULL, 1)")
    assert (
        query_df.union(reference_df)
        .select(xxhash64(col("items")[0]))
        .distinct()
        .count()
        == 1
    )
    assert similar_set_for_each(query_df, reference_df, 0.6).count() == 0
