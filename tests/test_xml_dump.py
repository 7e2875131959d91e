"""The fast path for simple XML rows matches the XML parser, and the loader avoids unnecessary per-line work."""

import random

from pyspark.sql import functions as F

from askmill.sources import xml_dump
from askmill.sources.xml_rows import with_attributes
from askmill.workspace import make_unique_name
from tests.support import assert_rows, plan_of, collect_rows, table

ATTRIBUTES = {"id": "Id", "post_id": "PostId", "text": "Text"}


def test_fast_path_matches_xml_parser(spark, monkeypatch):
    # These rows are synthetic, and many are intentionally malformed.
    names = [*ATTRIBUTES.values()] * 6 + [
        "Body",
        "BODY",
        "ID",
        "id",
        "Other_1",
        "xmlns",
        "Xmlns",
        "a:Id",
        "1",
    ]
    common_tokens = [
        "4",
        " ",
        "NA",
        "null",
        "é",
        "🙂",
        ">",
        "/>",
        "'",
        "\\",
        "&amp;",
        "lt;",
        "&lt;",
        "&gt;",
        "&quot;",
        "&#xA;",
    ]
    edge_tokens = [
        "&#xD;",
        "&#x9;",
        "&apos;",
        "&#65;",
        "&#0;",
        "&",
        "<",
        "<row",
        '"',
        "\t",
        "\x01",
        " Id=",
        "=",
        "]]>",
    ]
    edge_tokens += map(
        chr, [0x7F, 0x85, 0x2028, 0x212A, 0xFEFF, 0xFFFD, 0xFFFE, 0xFFFF, 0x10FFFF]
    )
    rng, lines = random.Random(1), set()
    for _ in range(6000):
        values = [
            "".join(rng.choices(common_tokens * 4 + edge_tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(5))
        ]
        attributes = "".join(
            f'{rng.choice([" "] * 30 + ["", "  "])}{rng.choice(names)}="{value}"'
            for value in values
        )
        lines.add(
            f"  <row{attributes}{rng.choice([' />', '/>'] * 9 + ['>', ' /> ', ' />x/>'])}"
        )
    lines_df = table(spark, "line STRING", zip(lines))
    fast_path_rows = collect_rows(with_attributes(lines_df, ATTRIBUTES))
    monkeypatch.setattr("askmill.sources.xml_rows._PLAIN_ROW", "(?!)")
    assert_rows(with_attributes(lines_df, ATTRIBUTES), fast_path_rows)


def test_simple_rows_skip_xml_parser_and_file_path_filter(spark, tmp_path, monkeypatch):
    plans = []
    original_store_tables = xml_dump.store_tables

    def capture_plans_and_store(parsed_dfs, *args):
        plans.extend(map(plan_of, parsed_dfs))
        return original_store_tables(parsed_dfs, *args)

    monkeypatch.setattr(xml_dump, "store_tables", capture_plans_and_store)
    monkeypatch.setattr(
        F, "from_xml", lambda line, schema, options: F.lit(None).cast(schema)
    )
    rows = [
        '  <row Text=" é &amp;lt;&#xA;&quot;" Id="1" />',
        '  <row Id="2" License="free" Text=""/>',
    ]
    (tmp_path / "Comments [1] 100%.xml").write_text(
        "\n".join(["<comments>", *rows, "</comments>"]), "utf-8"
    )
    (tmp_path / "Tags.xml").write_text('<row Id="3" />')
    loaded = xml_dump.load_dump(
        spark, str(tmp_path), str(tmp_path / "tables"), make_unique_name("dump")
    )
    assert_rows(
        loaded.table("post_comments").select("id", "text"), [(1, ' é &lt;\n"'), (2, "")]
    )
    assert loaded.quarantine().isEmpty()
    filters = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Condition")
    ]
    assert filters and not any("file_path" in line for line in filters)
