"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from askmill.cli import main
from askmill.plans.duckdb_sql import POSTS_PER_YEAR
from askmill.registry import JOBS
from askmill.sources.csv_files import write_csv
from askmill.sources.schemas import EXPORT_SOURCES
from askmill.sources.site import Site
from tests.support import assert_matches_sql


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in lines] == list(JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "x"], ["posts_per_year", "x", "--target", "y"]]
)
def test_run_rejects_invalid_job_or_option(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])


def test_job_runs_on_tables_loaded_from_export(spark, awkward_folder, tmp_path, capsys):
    for source in EXPORT_SOURCES:
        write_csv(
            Site(spark, awkward_folder).table(source.table),
            str(tmp_path / "files" / source.name),
        )
    assert (
        main(
            [
                "load",
                str(tmp_path / "files"),
                str(tmp_path / "tables"),
                "--prefix",
                "cli_",
            ]
        )
        == 0
    )
    tables_dir = capsys.readouterr().out.split()[-1]
    assert (
        main(
            ["run", "posts_per_year", tables_dir, "--output", str(tmp_path / "report")]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")), POSTS_PER_YEAR, awkward_folder
    )


def test_rejects_directory_without_export_files_or_tables(spark, tmp_path, capsys):
    for arguments in (["load", str(tmp_path)], ["run", "posts_per_year"]):
        with pytest.raises(SystemExit, match="2"):
            main([*arguments, str(tmp_path / "tables")])
    assert re.search("no files.*posts.parquet", capsys.readouterr().err, re.DOTALL)


def test_load_rejects_incomplete_export_before_writing(spark, tmp_path, capsys):
    for name in ("Posts.csv", "Tags.csv"):
        (tmp_path / name).write_text("Id\n")
    with pytest.raises(SystemExit, match="2"):
        main(["load", str(tmp_path), str(tmp_path / "tables")])
    assert re.search(
        "no files of Users, Comments, Badges, Votes.*Tags.csv", capsys.readouterr().err
    )
    assert not (tmp_path / "tables").exists()


def test_check_command_sets_exit_code(spark, awkward_folder, capsys):
    query = "SELECT strftime('%Y', creation_date) AS year, id FROM posts"
    query = f"SELECT year, count(*) AS total_number FROM ({query}) GROUP BY year ORDER BY year"
    assert main(["check", "posts_per_year", query, awkward_folder]) == 0
    assert main(["check", "posts_per_year", f"{query} DESC", awkward_folder]) == 1
    assert "order" in capsys.readouterr().out


def test_follow_counts_posts_from_incoming_files(spark, awkward_folder, tmp_path):
    input_dir = str(tmp_path / "Posts")
    report_dir = str(tmp_path / "report")
    write_csv(Site(spark, awkward_folder).posts, input_dir)
    assert (
        main(["follow", input_dir, str(tmp_path / "target"), "--output", report_dir])
        == 0
    )
    assert_matches_sql(spark.read.parquet(report_dir), POSTS_PER_YEAR, awkward_folder)


def test_sql_command_prints_query_result(spark, awkward_folder, capsys):
    query = "SELECT min(strftime('%Y', CreationDate)) FROM Comments"
    assert main(["sql", query, awkward_folder, "--export-names"]) == 0
    assert "1969" in capsys.readouterr().out


def test_compare_command_sets_exit_code(spark, awkward_folder, empty_folder, capsys):
    votes_path = f"{awkward_folder}/votes.parquet"
    assert main(["compare", votes_path, votes_path]) == 0
    assert main(["compare", votes_path, f"{empty_folder}/votes.parquet"]) == 1
    assert main(["compare", votes_path, f"{awkward_folder}/badges.parquet"]) == 1
    assert (
        "column 2: left has post_id bigint, right has name string"
        in capsys.readouterr().out
    )
