"""Tests for loading an export into catalog tables, using synthetic input files."""

import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from askmill.plans.checked import validate_reports, load_export_and_validate_reports
from askmill.registry import JOBS
from askmill.sources.catalog import TableExistsError, save_table
from askmill.sources.csv_files import read_records
from askmill.sources.export_files import find_gaps
from askmill.sources.extra_columns import with_extra_columns
from askmill.sources.loader import load_export
from askmill.sources.xml_dump import load_dump
from askmill.workspace import make_unique_name
from tests.support import assert_rows, collect_rows

FILES = {
    "Posts.csv": (
        "Id,PostTypeId,CreationDate,OwnerUserId,ViewCount,Title,CommentCount,Tags\n"
        '1,1,2020-05-01,7.0,30,"One, two\nthree",1,<a><b>\n'
        "2,1,junk,7,12,NA,0,\n"
        "3,1\n"
    ),
    "Users.csv": "Location,Reputation,DisplayName,Id\n,5,null,7\n",
    "Comments.csv": "PostId,Score\n1,4\n",
    "Votes-1.csv": "PostId,VoteTypeId,CreationDate\n2,3,2021-01-01\n",
    "Votes-2.csv": "PostId,CreationDate\n2,2021-01-01\n",
}


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, content in FILES.items():
        (folder / name).write_text(content)
    return str(folder)


@pytest.fixture
def prefix():
    return f"{make_unique_name('test')}_"


def list_tables_with_prefix(spark, prefix):
    return sorted(
        table.name.removeprefix(prefix)
        for table in spark.catalog.listTables(pattern=f"{prefix}*")
    )


def test_load_creates_queryable_tables_and_quarantines_invalid_records(
    spark, files, prefix, tmp_path
):
    loaded = load_export(read_records(spark, files), str(tmp_path / "tables"), prefix)
    assert list_tables_with_prefix(spark, prefix) == [
        "badges",
        "post_comments",
        "posts",
        "site_users",
        "votes",
    ]
    assert_rows(
        spark.sql(f"SELECT id, title FROM {prefix}posts"),
        [(1, "One, two\nthree"), (2, "NA")],
    )
    assert spark.table(f"{prefix}badges").isEmpty()
    assert_rows(
        JOBS["top_tags_per_year"](spark, loaded.folder).select("tag"), [("a",), ("b",)]
    )
    assert_rows(
        loaded.quarantine(),
        [
            (f"file:{files}/Posts.csv", 3, "Posts", "field_count", "3,1"),
            (f"file:{files}/Votes-2.csv", 1, "Votes", "missing_column", "2,2021-01-01"),
        ],
    )


def test_load_supports_custom_null_values(spark, files, prefix, tmp_path):
    records = read_records(spark, files)
    loaded = load_export(
        records, str(tmp_path / "tables"), prefix, null_texts=["NA", "Posts"]
    )
    assert_rows(loaded.table("posts").select("title"), [("One, two\nthree",), (None,)])
    assert_rows(loaded.quarantine().select("source_table"), [("Posts",), ("Votes",)])


def test_relative_location_resolves_correctly_in_catalog(
    spark, files, prefix, tmp_path
):
    location = os.path.relpath(tmp_path / "it's 100% here")
    assert (
        load_export(read_records(spark, files), location, prefix).table("posts").count()
        == 2
    )


def test_load_fails_without_side_effects_if_table_exists(
    spark, files, prefix, tmp_path
):
    save_table(spark.range(3), f"{prefix}votes", str(tmp_path / "earlier"))
    with pytest.raises(TableExistsError, match=f"{prefix}votes"):
        load_export(read_records(spark, files), str(tmp_path / "tables"), prefix)
    with pytest.raises(TableExistsError):
        save_table(spark.range(9), f"{prefix}votes", str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
    assert list_tables_with_prefix(spark, prefix) == ["votes"]
    assert spark.table(f"{prefix}votes").count() == 3


def test_failed_write_registers_no_tables_and_can_be_retried(
    spark, files, prefix, tmp_path
):
    records = read_records(spark, files)
    failing_col = F.when(F.col("record_no") == 3, F.raise_error("stopped")).otherwise(
        F.col("csv_text")
    )
    with pytest.raises(PySparkException, match="stopped"):
        load_export(
            records.withColumn("csv_text", failing_col),
            str(tmp_path / "tables"),
            prefix,
        )
    assert list_tables_with_prefix(spark, prefix) == []
    assert (
        load_export(records, str(tmp_path / "tables"), prefix).table("posts").count()
        == 2
    )


def test_interrupted_registration_rolls_back_catalog_entries(
    spark, files, prefix, tmp_path, monkeypatch
):
    original_create_table = spark.catalog.createTable

    def interrupt_on_votes(name, **options):
        if name.endswith("votes"):
            raise KeyboardInterrupt
        return original_create_table(name, **options)

    monkeypatch.setattr(spark.catalog, "createTable", interrupt_on_votes)
    with pytest.raises(KeyboardInterrupt):
        load_export(read_records(spark, files), str(tmp_path / "tables"), prefix)
    assert list_tables_with_prefix(spark, prefix) == []


def test_load_and_validate_reports_end_to_end(spark, files, prefix, tmp_path):
    result = load_export_and_validate_reports(
        spark, files, str(tmp_path / "tables"), prefix
    )
    assert result.mismatched == [] and result.gaps.absent_sources == ["Badges"]
    assert collect_rows(result.rows) == [
        ("posts_per_year", 1, None, 1.0, True),
        ("posts_per_year", 2, "2020", 1.0, True),
        ("top_users_by_views", 1, "null", 42.0, True),
        ("top_questions_by_comment_score", 1, "One, two\nthree", 4.0, True),
        ("top_posts_by_period_votes", 1, "NA", 1.0, True),
    ]


def test_adhoc_sql_and_temp_views_do_not_shadow_loaded_tables(
    spark, files, awkward_folder, tmp_path
):
    database = make_unique_name("site")
    spark.sql(f"CREATE DATABASE {database}")
    spark.catalog.setCurrentDatabase(database)
    try:
        loaded = load_export(read_records(spark, files), str(tmp_path / "tables"))
        expected = collect_rows(validate_reports(spark, loaded.names).rows)
        JOBS["sql_query"](spark, awkward_folder).collect()
        assert spark.table("posts").count() == 2
        spark.range(1).createTempView("votes")
        assert collect_rows(validate_reports(spark, loaded.names).rows) == expected
    finally:
        spark.catalog.dropTempView("votes")
        spark.catalog.setCurrentDatabase("default")


def test_every_file_is_loaded_or_reported(spark, tmp_path):
    post_files = ["Posts.csv", "posts-2.csv", "Posts-3.CSV", "site.com-Posts.csv"]
    unrecognised = ["PostLinks.csv", "Posts-and-Votes.csv", "Votes.txt"]
    for name in post_files + unrecognised:
        (tmp_path / name).write_text(name)
    assert_rows(
        read_records(spark, str(tmp_path))
        .filter("source_table != ''")
        .select("csv_text"),
        zip(post_files),
    )
    gaps = find_gaps(spark, str(tmp_path))
    assert gaps.absent_sources == ["Users", "Comments", "Badges", "Votes"]
    assert (gaps.unrecognised_files, gaps.examples) == (
        3,
        [f"file:{tmp_path}/{name}" for name in unrecognised],
    )


def test_undeclared_columns_load_as_strings_with_unique_names(spark, prefix, tmp_path):
    (tmp_path / "Comments-1.csv").write_text(
        "PostId,Score,Body,BODY,,Body,a.b `c`,Reason\n1,2.0,12.0,NA,x,y, z,r\n"
    )
    (tmp_path / "Comments-2.csv").write_text("PostId,Score,HeaderOnly\n")
    (tmp_path / "Comments-3.csv").write_text('PostId,Unusable\n1,"two\nlines"\n')
    records = read_records(spark, str(tmp_path))
    loaded = load_export(
        records, str(tmp_path / "tables"), prefix, sources=with_extra_columns(records)
    )
    [row] = spark.sql(
        f"SELECT * EXCEPT (id, creation_date, user_id, text) FROM {prefix}post_comments"
    ).collect()
    extra_columns = {
        "body": "NA",
        "body_2": "12.0",
        "header_only": None,
        "reason_2": "r",
        "a_b_c": " z",
    }
    assert row.asDict() == {"post_id": 1, "score": 2, **extra_columns}
    assert collect_rows(loaded.rejections()) == [("Comments", "missing_column", 1, 2)]


def test_xml_load_maps_attributes_by_name_and_quarantines_malformed_rows(
    spark, prefix, tmp_path
):
    valid_lines = [
        '  <row Name=" a &amp;amp; &#xA;&#128578; " Id="9007199254740993" Date="2021-03-14T02:30:00.000001" />',
        "\t<row Id='2' TagBased='True' Name='' Unknown='>'/>",
    ]
    invalid_lines = {
        '<row Id="x" />': "bad_value",
        '<row Id="4" Name="&nope;" />': "bad_markup",
        '<row Id="5" /><row Id="6" />': "bad_markup",
        '<row Id="7" Na': "bad_markup",
    }
    lines = [
        '\ufeff<?xml version="1.0" encoding="utf-8"?>',
        "<badges>",
        *valid_lines,
        *invalid_lines,
        "",
        "</badges>",
    ]
    (tmp_path / "Badges.xml").write_bytes("\r\n".join(lines).encode())
    loaded = load_dump(spark, str(tmp_path), str(tmp_path / "tables"), prefix)
    assert_rows(
        spark.sql(f"SELECT id, name, date, tag_based FROM {prefix}badges"),
        [
            (2**53 + 1, " a &amp; \n🙂 ", datetime(2021, 3, 14, 2, 30, 0, 1), None),
            (2, "", None, True),
        ],
    )
    assert_rows(loaded.quarantine().select("csv_text", "reason"), invalid_lines.items())
    assert loaded.table("posts").isEmpty()
