import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from hirelens.llm import queries
from hirelens.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from hirelens.plain_sql import load_sql
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force(texts: dict) -> dict:
    groups = {
        doc_id: [
            other_id
            for other_id in texts
            if (texts[other_id] or "") == (texts[doc_id] or "")
        ]
        for doc_id in texts
    }
    digests = {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (max(group), len(group), doc_id == max(group), digests[doc_id])
        for doc_id, group in groups.items()
    }


def test_splits_only_buckets_over_capacity(spark, tmp_path):
    index = HashIndex.build(
        documents(spark, {n: f"text {n}" for n in range(300)}),
        str(tmp_path),
        bucket_keys=10,
    )
    key_counts = dict(
        index.buckets.groupBy("bucket").agg(count_distinct("key")).collect()
    )
    slots = index.directory.collect()
    global_depth = max(slot.local_depth for slot in slots)
    assert (
        sorted(slot.slot for slot in slots) == list(range(2**global_depth))
        and max(key_counts.values()) <= 10
    )
    assert len({slot.local_depth for slot in slots}) > 1
    for slot in slots:
        shift = global_depth - slot.local_depth + 1
        buckets_under_parent = {
            other.bucket for other in slots if other.slot >> shift == slot.slot >> shift
        }
        assert sum(key_counts.get(bucket, 0) for bucket in buckets_under_parent) > 10
    owners = [slot.owner for slot in sorted(slots, key=lambda slot: slot.slot)]
    assert owners == sorted(owners) and len(set(owners)) > 1


@pytest.mark.parametrize("hash_bits", [2, 62])
def test_matches_exact_bytes_despite_hash_collisions_and_skew(
    spark, tmp_path, as_on_a_cluster, hash_bits
):
    texts = {
        n: "a third of all rows" if n % 3 == 0 else f"text {n % 100}"
        for n in range(300)
    }
    index = HashIndex.build(documents(spark, texts), str(tmp_path), hash_bits=hash_bits)
    assert collect_by_id(index.groups(), *COLUMNS) == brute_force(texts)
    assert (index.buckets.agg(F.max("link")).first()[0] > 1) == (hash_bits == 2)
    new_documents = documents(
        spark,
        {
            1_000: "text 99",
            1_001: "text 99 ",
            1_002: None,
            1_003: "a third of all rows",
        },
    )
    actual = collect_by_id(
        HashIndex(spark, str(tmp_path)).look_up(new_documents), "keep_id"
    )
    assert actual == {1_000: 299, 1_001: None, 1_002: None, 1_003: 297}


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result, load_sql("exact_duplicates", "hirelens.llm"), sample_dir)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_id(
        find_duplicate_groups(make_edge_case_documents(spark)), *COLUMNS
    ) == brute_force(EDGE_CASE_TEXTS)
    assert drop_exact_duplicates(documents(spark, {})).count() == 0
