"""Tests for reading and writing CSV files. The malformed files used here are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from askmill.session import session_settings
from askmill.sources.csv_files import read_records, write_csv
from askmill.sources.csv_table import read_csv_table
from askmill.sources.export import load_rows, quarantine_invalid_records
from askmill.sources.schemas import BADGES_CSV, COMMENTS_CSV
from askmill.workspace import checkpoint
from tests.awkward_site import TEXTS
from tests.support import LARGE_DATA_SETTINGS, assert_rows, plan_of, collect_rows, table

BOTH_READERS = pytest.mark.parametrize(
    "whole_file_bytes", [2**20, 0], ids=["whole", "by line"]
)


def reference_split_records(content: str) -> list[str]:
    """Split CSV text into records character by character. Only a leading quote opens a quoted field."""
    records, record, state = [], "", "field start"
    for char in content:
        if char == "\n" and state != "quoted":
            records, record, state = [*records, record], "", "field start"
            continue
        record += char
        if state == "quoted":
            state = "after quote" if char == '"' else "quoted"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = "field start" if char == "," else "plain"
    trailing_records = (
        record.removesuffix("\n").split("\n")
        if state == "quoted"
        else [record] * bool(record)
    )
    return [text.removesuffix("\r") for text in records + trailing_records]


def make_export_records(spark, source, *csv_texts):
    rows = [
        ("file", record_no, source, text) for record_no, text in enumerate(csv_texts)
    ]
    return table(spark, "export_records", rows)


@BOTH_READERS
def test_splits_records_regardless_of_block_boundaries(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr("askmill.sources.csv_lines.MARGIN_LINES", 3)
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é"]
    expected = []
    contents = ["".join(rng.choices(tokens, k=rng.randint(1, 200))) for _ in range(12)]
    edge_cases = [
        "only",
        "\n",
        "\nx",
        '"',
        '"open\n\nx\n',
        '"two\nlines"\nx',
        'a\n"',
        'a\n"b""\n',
    ]
    for i, content in enumerate(contents + edge_cases):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
        expected += [
            (f"file:{tmp_path}/{i}.csv", *pair)
            for pair in enumerate(reference_split_records(content))
        ]
    small_block_settings = {
        "spark.sql.files.maxPartitionBytes": "40",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, small_block_settings):
        records = read_records(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
        assert_rows(records.select("file_name", "record_no", "csv_text"), expected)


@BOTH_READERS
def test_misplaced_quote_invalidates_only_its_own_record(
    spark, tmp_path, whole_file_bytes
):
    content = (
        '\ufeffName,Date\r\n5" disk,2020-01-01\r\n"two\r\nlines",2020-01-02\r\n"cut off'
    )
    (tmp_path / "Badges.csv").write_bytes(content.encode())
    records = read_records(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert collect_rows(load_rows(records, BADGES_CSV.required_only())) == [
        ("two\r\nlines", datetime(2020, 1, 2))
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["few blocks", "as if huge"]
)
def test_whole_file_and_line_readers_match_on_malformed_files(
    spark, tmp_path, settings
):
    contents = [
        b"A\n\xff\xe2\x82\n\xed\xa0\x80",
        b'\xef\xbb\xbf"A\nB\r\n\n',
        b'A\n"x\n',
        b"\xef\xbb\xbf",
        b"\n\r",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    with session_settings(spark, settings):
        whole_file_df, by_line_df = (
            read_records(spark, str(tmp_path), whole_file_bytes=size)
            for size in (99, 0)
        )
        assert_rows(
            by_line_df.drop("layout_key"),
            collect_rows(whole_file_df.drop("layout_key")),
        )


@BOTH_READERS
def test_lines_after_unclosed_quote_are_quarantined_individually(
    spark, tmp_path, whole_file_bytes
):
    lines = ["PostId,Score", "1,1", '2,"2', *(f"{i},0" for i in range(3, 20_000))]
    (tmp_path / "Comments.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        records = read_records(
            spark, str(tmp_path / "Comments.csv"), whole_file_bytes=whole_file_bytes
        )
    assert collect_rows(load_rows(records, COMMENTS_CSV.required_only())) == [(1, 1)]
    assert_rows(
        quarantine_invalid_records(records, str(tmp_path / "quarantine")).select(
            "record_no", "reason", "csv_text"
        ),
        [
            (2, "bad_quoting", lines[2]),
            *((i, "after_open_quote", lines[i]) for i in range(3, 20_000)),
        ],
    )


def test_large_file_is_scanned_twice_and_only_block_boundaries_are_shuffled(
    spark, tmp_path, monkeypatch
):
    plans, checkpoint_row_counts = [], []

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        checkpoint_row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    for module in ("sources.csv_lines", "operators.joins"):
        monkeypatch.setattr(f"askmill.{module}.checkpoint", checkpoint_spy)
    (tmp_path / "Badges.csv").write_text(
        "Name,Date\n" + '"three\nlines\nlong",\n' * 10_000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50001"}):
        loaded_df = load_rows(
            read_records(spark, str(tmp_path), whole_file_bytes=0),
            BADGES_CSV.required_only(),
        )
    final_plan = plan_of(loaded_df)
    text_scan_pattern = (
        r"\) Scan ExistingRDD.*\nOutput \[3\]: \[file_name#\d+, block#\d+L, line#"
    )
    assert [
        len(re.findall(text_scan_pattern, plan)) for plan in [*plans, final_plan]
    ] == [1, 0, 0, 0, 1]
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)#", final_plan) == [
        ("file_name", "source_table")
    ]
    assert max(checkpoint_row_counts) < 20
    assert collect_rows(loaded_df) == [("three\nlines\nlong", None)] * 10_000


def test_many_small_files_load_without_shuffle(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"Badges-{i}.csv").write_text(
            "Name,Date\nx,\n" if i % 2 else "Date,Name\n,x\n"
        )
    with session_settings(spark, {"spark.askmill.broadcastBytes": "1000"}):
        loaded_df = load_rows(
            read_records(spark, str(tmp_path)), BADGES_CSV.required_only()
        )
    assert "hashpartitioning" not in plan_of(loaded_df)
    assert collect_rows(loaded_df) == [("x", None)] * 100


def test_small_file_is_split_once_and_empty_file_has_no_records(spark, tmp_path):
    for name, content in {
        "Badges.csv": "Name\nx\n",
        "Posts.csv": "",
        "Votes.csv": "\ufeff",
    }.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    records = read_records(spark, str(tmp_path))
    branches = records.filter("is_header"), records.filter("record_no != 0")
    split_call_pattern = r"regexp_extract_all\((?:content#|invoke\(value#)"
    assert [
        len(re.findall(split_call_pattern, plan_of(branch))) for branch in branches
    ] == [0, 1]
    assert [plan_of(branch).count(") Scan text") for branch in branches] == [1, 1]
    assert_rows(
        records.select("source_table", "record_no", "csv_text"),
        [("Badges", 0, "Name"), ("Badges", 1, "x")],
    )


def test_source_table_is_inferred_from_file_or_directory_name(spark, tmp_path):
    root = tmp_path / "Users" / "export"
    (root / "Votes").mkdir(parents=True)
    for name in [
        "Posts.csv",
        "Badges-007.csv",
        "Votes/part-1.csv",
        "PostsHistory.csv",
        "Posts.xml",
    ]:
        (root / name).write_text(name)
    (root / "Comments.csv.gz").write_bytes(gzip.compress(b"packed"))
    assert dict(
        collect_rows(read_records(spark, str(root)).select("csv_text", "source_table"))
    ) == {
        "Posts.csv": "Posts",
        "Badges-007.csv": "Badges",
        "Votes/part-1.csv": "Votes",
        "PostsHistory.csv": "",
        "packed": "Comments",
    }


def test_long_fields_and_wide_records_are_not_truncated(spark):
    name = 'a "quoted", word\n' * 100_000
    num_extra_columns = 20_000
    record = '"' + name.replace('"', '""') + '",' + ',""' * num_extra_columns
    records = make_export_records(
        spark, "Badges", "Name,Date" + ",Extra" * num_extra_columns, record
    )
    assert collect_rows(load_rows(records, BADGES_CSV.required_only())) == [
        (name, None)
    ]


def test_integer_parsing_is_strict(spark):
    valid = {
        "+12": 12,
        "-007.0": -7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1.00",
        "1.",
        "1e3",
        " 1",
        "1\n",
        "0x1",
        "-",
        "٣",
        "",
    ]
    raw_values = [*valid, *invalid]
    lines = [f'{i},"{text}"' for i, text in enumerate(raw_values)]
    records = make_export_records(spark, "Comments", "PostId,Score", *lines)
    assert_rows(
        load_rows(records, COMMENTS_CSV.required_only()),
        enumerate(map(valid.get, raw_values)),
    )


def test_date_parsing_is_strict(spark):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-12-31T23:59:59.9999999": datetime(2021, 12, 31, 23, 59, 59, 999_999),
    }
    invalid = [
        "2021-02-29",
        "2020-1-1",
        "2020",
        "2020-01-01T24:00:00",
        "2020-01-01T10:00:00Z",
        "0000-01-01",
    ]
    records = make_export_records(
        spark, "Badges", "Name,Date", *(f"{text},{text}" for text in [*valid, *invalid])
    )
    assert_rows(
        load_rows(records, BADGES_CSV.required_only()),
        (valid | dict.fromkeys(invalid)).items(),
    )


def test_invalid_record_is_quarantined_with_first_matching_reason(spark, tmp_path):
    lines = ["Id,PostId,Score", "junk,1,", '1,"NA', "1,NA", "1,NA,2"]
    records = make_export_records(spark, "Comments", *lines).union(
        make_export_records(spark, "Votes", "PostId", '"')
    )
    quarantine_invalid_records(records, str(tmp_path / "quarantine"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("csv_text", "reason"),
        [
            ('"', "missing_column"),
            ('1,"NA', "bad_quoting"),
            ("1,NA", "field_count"),
            ("1,NA,2", "bad_value"),
        ],
    )


def test_writes_standard_csv_with_header_in_each_file(spark, tmp_path):
    rows = [
        (2**63 - 1 - n, text, "2021-03-14T02:30:00.000001")
        for n, text in enumerate(TEXTS)
    ]
    df = table(spark, "post_id BIGINT, title STRING, creation_date TIMESTAMP_NTZ", rows)
    write_csv(df.coalesce(1), str(tmp_path / "out"), records_per_file=5)
    actual = []
    for path in (tmp_path / "out").glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline=""), strict=True
        )
        assert header == ["PostId", "Title", "CreationDate"] and len(records) <= 5
        actual += [
            (int(post_id), title, timestamp) for post_id, title, timestamp in records
        ]
    assert sorted(actual) == sorted(rows)


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Id,Unit price,Seen,Ok,Code,Note\n1.0,2,2020-01-01,TRUE,007,\n"
    )
    (tmp_path / "b.csv").write_text("Id,Unit price,Seen,Ok,Code\n2,2.5e1,,false,NA\n")
    result = read_csv_table(spark, str(tmp_path))
    assert result.dtypes == [
        ("Id", "bigint"),
        ("Unit price", "double"),
        ("Seen", "timestamp_ntz"),
        ("Ok", "boolean"),
        ("Code", "string"),
        ("Note", "string"),
    ]
    expected = [
        (1, 2.0, datetime(2020, 1, 1), True, "007", None),
        (2, 25.0, None, False, "NA", None),
    ]
    assert_rows(result, expected)


def test_explicit_schema_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("B,A\n1,x\n")
    assert collect_rows(
        read_csv_table(spark, str(tmp_path), "A STRING, B BIGINT, C DOUBLE")
    ) == [("x", 1, None)]
    with pytest.raises(ValueError, match="binary"):
        read_csv_table(spark, str(tmp_path), "A BINARY")


def test_explicit_file_path_supports_any_extension_and_common_data_types(
    spark, tmp_path
):
    (tmp_path / "b.txt").write_text(
        "N,Day,Price\n7,2020-02-29,12345678901234567.89\n2147483648,2021-02-29,x\n"
    )
    result = read_csv_table(
        spark, str(tmp_path / "b.txt"), "N INT, Day DATE, Price DECIMAL(19, 2)"
    )
    assert_rows(
        result,
        [(7, date(2020, 2, 29), Decimal("12345678901234567.89")), (None, None, None)],
    )
    with pytest.raises(ValueError, match="b.txt does not end in .csv"):
        read_csv_table(spark, str(tmp_path))


def test_malformed_records_raise_unless_quarantine_is_set(spark, tmp_path):
    path = tmp_path / "a.csv"
    quarantine_dir = str(tmp_path / "quarantine")
    path.write_text("A\n1\n2,3\n")
    with pytest.raises(
        PySparkException, match="Record 2 of .*a.csv is malformed: field_count"
    ):
        read_csv_table(spark, str(path), "A INT").collect()
    assert collect_rows(
        read_csv_table(spark, str(path), "A INT", quarantine=quarantine_dir)
    ) == [(1,)]
    assert collect_rows(
        spark.read.parquet(quarantine_dir).select("reason", "csv_text")
    ) == [("field_count", "2,3")]
