"""Generate a small synthetic site that covers the edge cases the table schemas allow.

The data includes nulls in any column, dangling foreign keys, ties, and timestamps at the boundaries
of years, intervals and daylight-saving gaps. Every table has a hot key with about a third of its rows.
"""

import random
from datetime import datetime, timedelta

from askmill.sources.schemas import EXPORT_SOURCES, header_name

BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2016-02-29 12:00",
        "2018-11-04 01:30",
        "2019-01-01",
        "2020-03-15",
        "2021-03-14 02:30",
        "2021-07-01",
        "2022-01-01",
        "2023-01-01",
    )
]
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = [
    timedelta(minutes=minutes, days=days) + delta
    for minutes, days in [
        (0, 0),
        (30, 0),
        (60, 0),
        (0, 1),
        (0, 7),
        (0, 8),
        (0, 30),
        (0, 31),
        (0, 366),
    ]
    for delta in (-ONE_MICROSECOND, timedelta(0), timedelta(0), ONE_MICROSECOND)
]
TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "00417",
    "plain words",
    " Plain words ",
    "\tplain words",
    'say "hi", then\nleave',
    '"',
    "ends in a return\r",
    "two\r\nlines",
    "back\\slash\\",
    "caf\u00e9",
    "cafe\u0301",
    "～ wave",
    "🧩 puzzle",
]
TAG_LISTS = [
    "",
    "<>",
    "<a>",
    "<A>",
    "<a><a><b>",
    "<b><a><c++>",
    "x<c++><<b>><a",
    "<🧩><～><a>",
    "<d><e>",
]
# A mix of valid and deliberately malformed values.
NUMERIC_STRINGS = [
    "1",
    "1",
    "1.0",
    "+1",
    "2",
    "3",
    "3.0",
    "004",
    "12",
    "-7",
    "",
    "NA",
    "1,204",
    " 5",
    "1.5",
]
NUMERIC_STRINGS += ["1e3", "9223372036854775808", "1.00", "5\n", "٣"]
TIMESTAMP_STRINGS = [
    "2020-02-29",
    "2019-01-01T00:00:00",
    "2021-03-14 02:30:00.5",
    "2022-12-31T23:59:59.9999999",
    "",
]
TIMESTAMP_STRINGS += [
    "2021-02-29",
    "2020-13-01",
    "31/12/2019",
    "2020-01-01T24:00:00",
    "2020-01-01T10:00",
    "2020",
]


def generate_edge_case_site(
    seed: int = 0, num_posts: int = 120
) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, scaled to ``num_posts`` posts."""
    rng = random.Random(seed)
    user_ids = [-1, *rng.sample(range(1, num_posts), num_posts // 5)]
    post_ids = rng.sample(range(2**31 - num_posts, 2**31 + num_posts), num_posts)

    def choose_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def choose_skewed_id(ids):
        return ids[1] if rng.random() < 0.33 else choose_or_null([*ids, -5, -6])

    def make_timestamp():
        return choose_or_null(
            [rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS)]
        )

    def make_post(post_id):
        return {
            "id": post_id,
            "post_type_id": (
                1 if post_id == post_ids[1] else choose_or_null([1, 1, 1, 2, 2, 2, 5])
            ),
            "creation_date": (
                BOUNDARY_TIMESTAMPS[3] if post_id == post_ids[1] else make_timestamp()
            ),
            "owner_user_id": choose_skewed_id(user_ids),
            "view_count": choose_or_null([-3, 0, 1, 1, 5, 5, 40, 2**40]),
            "title": choose_or_null(TEXTS),
            "comment_count": choose_or_null([0, 1, 2]),
            "score": choose_or_null([-4, 0, 9]),
            "parent_id": choose_skewed_id(post_ids),
            "accepted_answer_id": choose_or_null(post_ids),
            "tags": choose_or_null(TAG_LISTS),
            "closed_date": choose_or_null([None, None, BOUNDARY_TIMESTAMPS[4]]),
        }

    def make_user(user_id):
        return {
            "id": user_id,
            "display_name": choose_or_null(TEXTS),
            "reputation": choose_or_null([-2, 1, 101]),
            "location": choose_or_null(TEXTS),
        }

    def duplicate_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def make_events(count, make_fields):
        ids = rng.sample(range(-count, 4 * count), count)
        return duplicate_and_shuffle(
            [
                {"id": event_id, "user_id": choose_skewed_id(user_ids), **make_fields()}
                for event_id in ids
            ]
        )

    posts = {post_id: make_post(post_id) for post_id in post_ids}
    for answer in posts.values():
        if answer["parent_id"] in posts and rng.random() < 0.4:
            posts[answer["parent_id"]]["accepted_answer_id"] = answer["id"]

    snapshots = []
    for user_id in [*user_ids, -5]:
        versions = [make_user(user_id)] * 3 + [make_user(user_id)]
        snapshots += [
            {**rng.choice(versions), "exported_at": ts}
            for ts in BOUNDARY_TIMESTAMPS
            if rng.random() < 0.8
        ]
    latest_snapshots = {row["id"]: row for row in snapshots}
    users = [
        {
            **rng.choice([latest_snapshots.get(user_id), make_user(user_id)]),
            "creation_date": make_timestamp(),
        }
        for user_id in user_ids
    ]
    updates = [
        {
            **make_post(post_id),
            "exported_at": ts,
            "deletion_date": choose_or_null([None, None, ts]),
        }
        for post_id in [*post_ids[: num_posts // 2], *range(num_posts // 10)]
        for ts in rng.sample(BOUNDARY_TIMESTAMPS, rng.randint(1, 4))
    ]
    return {
        "posts": list(posts.values()),
        "site_users": users,
        "post_comments": make_events(
            3 * num_posts,
            lambda: {
                "post_id": choose_skewed_id(post_ids),
                "score": choose_or_null([None, -2, 0, 1, 1]),
                "creation_date": make_timestamp(),
                "text": choose_or_null(TEXTS),
            },
        ),
        "badges": make_events(
            2 * num_posts,
            lambda: {"name": choose_or_null(TEXTS), "date": make_timestamp()},
        ),
        "votes": make_events(
            8 * num_posts,
            lambda: {
                "post_id": choose_skewed_id(post_ids),
                "vote_type_id": choose_or_null([1, 2, 2, 3, 3, 4, 8, 12]),
                "bounty_amount": choose_or_null([50, 100]),
                "creation_date": make_timestamp(),
            },
        ),
        "post_updates": duplicate_and_shuffle(updates),
        "user_snapshots": duplicate_and_shuffle(snapshots),
        "export_records": _generate_export_records(rng, num_posts),
    }


def _generate_export_records(rng: random.Random, size: int) -> list[dict]:
    values_by_type = {
        "long": NUMERIC_STRINGS,
        "timestamp_ntz": TIMESTAMP_STRINGS,
        "boolean": ["True", "FALSE", ""],
    }
    extra_columns = {
        "Ratio": ["1", "2.5", "-.5e-3", ""],
        "Blank": [""],
        "Seen": TIMESTAMP_STRINGS[:5],
        "Rank": ["7", "8.0"],
    }

    def format_record(values):
        def format_field(text):
            needs_quotes = any(char in text for char in '",\r\n') or rng.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(map(format_field, values))

    def maybe_corrupt(text):
        return rng.choice(
            [text] * 25
            + [text + ",", text + 'x"y', '"a"b,' + text, text + ',"open', ""]
        )

    records = []
    for source in EXPORT_SOURCES:
        values = {
            header_name(f.name): values_by_type.get(f.dataType.typeName(), TEXTS)
            for f in source.schema
        }
        values |= extra_columns
        columns = list(values)
        incomplete_columns = [
            name for name in columns if name != header_name(source.required[-1])
        ]
        file_specs = {
            "large": (source.name, columns, 2 * size),
            "shuffled": (source.name, rng.sample(columns, len(columns)), size // 2),
            "repeated-names": (source.name, columns + columns[:3], size // 4),
            "incomplete": (source.name, incomplete_columns, 4),
            "header-only": (source.name, columns + ["Unused"], 0),
            "broken-header": (source.name, columns, 3),
            "no-header": (source.name, columns, 3),
            "other": ("Tags", columns, 3),
        }
        for kind, (source_table, header, count) in file_specs.items():
            csv_records = {
                0: format_record(header) + ('"' if kind == "broken-header" else "")
            }
            for record_no in range(1, count + 1):
                csv_records[record_no] = maybe_corrupt(
                    format_record(rng.choice(values[name]) for name in header)
                )
            if kind == "no-header":
                del csv_records[0]
            metadata = {
                "file_name": f"{source_table}-{source.table}-{kind}.csv",
                "source_table": source_table,
            }
            records += [
                {**metadata, "record_no": record_no, "csv_text": text}
                for record_no, text in csv_records.items()
            ]
    rng.shuffle(records)
    return records
