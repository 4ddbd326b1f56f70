"""Tests for reading CSV deliveries and writing CSV datasets. The malformed files are synthetic."""

import gzip
import itertools
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hirelens.plans import cleanup, loading
from hirelens.plans.inputs import read_csv_table
from hirelens.schemas import CANDIDATES, SCORECARDS, STAGE_EVENTS
from hirelens.sources.csv_files import publish_csv
from hirelens.sources.deliveries import read_delivery
from hirelens.sources.store import Store
from tests.rows import (
    collect_column,
    create_table_df,
    read_csv_dataset,
    split_csv_records_brute_force,
    collect_tuples,
    write_csv_delivery,
    write_store,
)

SPECIAL_CHARS = ('"', ",", "\\", "\n", "\r", " ", "#", "é")
EDGE_CASE_STRINGS = [
    *(
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ),
    *(
        "\t",
        "\x00",
        "a\x00b",
        "\x85",
        "\u2028",
        "\ufeff",
        " NA",
        "Null",
        "'",
        "long,\n" * 1_000,
    ),
]
EDGE_CASE_ROWS = [
    {"interviewer_name": text, "submitted_at": text} for text in EDGE_CASE_STRINGS
]


@pytest.fixture(autouse=True, params=["whole", "in pieces"])
def either_division(request, spark):
    """Run each test with one input split per file, and again with splits of only a few lines."""
    if request.param == "in pieces":
        spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def scan_candidates_csv(spark, csv_dir, *columns: str) -> list[tuple]:
    return sorted(
        collect_tuples(
            read_csv_table(spark, str(csv_dir), CANDIDATES), "candidate_id", *columns
        )
    )


def test_published_csv_round_trips_with_spark_and_python_readers(spark, tmp_path):
    df = create_table_df(
        spark, SCORECARDS, *EDGE_CASE_ROWS, {"interviewer_name": "", "notes": "NA"}
    )
    assert sorted(publish_csv(df, str(tmp_path), "rows").collect()) == df.collect()
    assert [row["submitted_at"] for row in read_csv_dataset(tmp_path / "rows")] == [
        *EDGE_CASE_STRINGS,
        "",
    ]


def test_read_csv_table_preserves_text_from_spark_and_python_writers(spark, tmp_path):
    df = create_table_df(spark, SCORECARDS, *EDGE_CASE_ROWS)
    publish_csv(df, str(tmp_path / "ours"), "scorecards")
    for csv_dir in (
        str(tmp_path / "ours"),
        write_csv_delivery(tmp_path / "theirs", scorecards=EDGE_CASE_ROWS),
    ):
        assert (
            sorted(read_csv_table(spark, csv_dir, SCORECARDS).collect()) == df.collect()
        )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "candidates").mkdir()
    (tmp_path / "candidates.csv").write_text(
        "candidate_id,full_name,owner\n1,Ana,Ivo\n"
    )
    (tmp_path / "candidates_north.csv").write_bytes(
        '\ufeff"full_name",tag,candidate_id\r\nBo,x,2\r\n'.encode()
    )
    (tmp_path / "candidates" / "south.csv.gz").write_bytes(
        gzip.compress(b"owner,candidate_id,full_name\nZo,3,Cy")
    )
    assert scan_candidates_csv(spark, tmp_path, "full_name", "owner") == [
        (1, "Ana", "Ivo"),
        (2, "Bo", None),
        (3, "Cy", "Zo"),
    ]


def test_multiline_fields_are_preserved_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "candidates.csv").write_bytes(
        b'candidate_id,full_name,owner\r\n1,"a\r\nb\nc","Ivo"\r\n2,Bo,Zo\r\n'
    )
    assert scan_candidates_csv(spark, tmp_path, "full_name", "owner") == [
        (1, "a\r\nb\nc", "Ivo"),
        (2, "Bo", "Zo"),
    ]


def test_null_markers_missing_fields_and_invalid_numbers_become_null(spark, tmp_path):
    lines = [
        "candidate_id,years_experience,owner",
        "1,4.0,NA",
        '2,many,"N/A"',
        "3",
        '4,"",null',
        "5,NULL, NA",
    ]
    (tmp_path / "candidates.csv").write_text("\n".join(lines))
    expected = [
        (1, 4, None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, None, " NA"),
    ]
    assert scan_candidates_csv(spark, tmp_path, "years_experience", "owner") == expected


def test_read_csv_table_matches_files_by_table_alias(spark, tmp_path):
    (tmp_path / "pipeline_events_2026.csv").write_text("event_id,stage_name\n7,Panel\n")
    assert collect_tuples(
        read_csv_table(spark, str(tmp_path), STAGE_EVENTS), "event_id", "stage_name"
    ) == [(7, "Panel")]


@pytest.mark.parametrize(
    "records",
    ["1,Ana,x,surplus", '1,"Ana"na,x', '1,"Ana,x\n2,"Bo",x', '1,"Ana,x\n2,Bo,x\n'],
)
def test_scan_fails_on_malformed_record(spark, tmp_path, records):
    (tmp_path / "candidates.csv").write_text(f"candidate_id,full_name,tag\n{records}")
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_candidates_csv(spark, tmp_path)


@pytest.mark.parametrize(
    "bad", ['2,Bo,X,"R', '2,Bo 6" tall,X,R', '2,"Bo "B" Li",X,R', '2,"Bo,X,R']
)
def test_invalid_quoting_fails_load_but_cleaning_drops_only_that_record(
    spark, tmp_path, bad
):
    valid_lines = [
        f"{n},{name * 200},X,R"
        for n, name in ((1, "Al"), (3, "Cy"), (4, "Di"), (5, "Ed"))
    ]
    csv_dir = write_csv_delivery(tmp_path / "csv")
    store_dir = write_store(tmp_path / "store", candidates=[{"full_name": "Old"}])
    lines = [
        "candidate_id,full_name,current_company,target_role",
        valid_lines[0],
        bad,
        *valid_lines[1:],
        "",
    ]
    (tmp_path / "csv" / "candidates.csv").write_text("\n".join(lines))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="candidates.csv, line 3"
    ):
        loading.load_tables(spark, csv_dir, store_dir)
    assert collect_column(Store(spark, store_dir).candidates, "full_name") == ["Old"]
    counters = dict(cleanup.clean_and_validate(spark, csv_dir).collect())
    assert (
        counters["candidates_clean"],
        counters["malformed_records"],
        sum(counters.values()),
    ) == (4, 1, 5)


def test_record_splitting_matches_sequential_reader_on_random_input(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", '"\n', "é", "a few more words"]
    file_contents = {
        f"part {n}+%20.csv": "a,b\n" + "".join(rng.choices(tokens, k=900))
        for n in range(4)
    }
    (tmp_path / "new delivery").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "new delivery" / name).write_bytes(text.encode())
    records_df = read_delivery(spark, str(tmp_path / "new delivery")).orderBy(
        "record_id"
    )
    expected = [
        (name, *record)
        for name, text in file_contents.items()
        for record in split_csv_records_brute_force(text)
    ]
    assert (
        collect_tuples(records_df, "file_name", "line_no", "n_lines", "record_line")
        == expected
    )


@pytest.mark.parametrize("header", ["", "candidate_id,owner,Owner\n"])
def test_rejects_missing_header_or_duplicate_column_names(spark, tmp_path, header):
    (tmp_path / "candidates.csv").write_text(header)
    with pytest.raises(ValueError, match="candidates.csv needs a header"):
        scan_candidates_csv(spark, tmp_path)
