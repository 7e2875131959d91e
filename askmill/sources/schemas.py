"""The declared schema of every table, and the CSV source that each main table comes from."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()


def build_schema(
    columns: Mapping[str, DataType], after: StructType | None = None
) -> StructType:
    """A schema of the given nullable columns, following the columns of ``after``."""
    fields = [StructField(name, kind) for name, kind in columns.items()]
    return StructType([*(after or []), *fields])


POSTS = build_schema(
    {
        "id": INTEGER,
        "post_type_id": INTEGER,
        "creation_date": TIME,
        "owner_user_id": INTEGER,
        "view_count": INTEGER,
        "title": TEXT,
        "comment_count": INTEGER,
        "score": INTEGER,
        "parent_id": INTEGER,
        "accepted_answer_id": INTEGER,
        "tags": TEXT,
        "closed_date": TIME,
    }
)
USERS = build_schema(
    {
        "id": INTEGER,
        "display_name": TEXT,
        "reputation": INTEGER,
        "location": TEXT,
        "creation_date": TIME,
        "about_me": TEXT,
    }
)
COMMENTS = build_schema(
    {
        "id": INTEGER,
        "post_id": INTEGER,
        "score": INTEGER,
        "creation_date": TIME,
        "user_id": INTEGER,
        "text": TEXT,
    }
)
BADGES = build_schema(
    {
        "id": INTEGER,
        "name": TEXT,
        "date": TIME,
        "user_id": INTEGER,
        "class": INTEGER,
        "tag_based": FLAG,
    }
)
VOTES = build_schema(
    {
        "id": INTEGER,
        "post_id": INTEGER,
        "vote_type_id": INTEGER,
        "creation_date": TIME,
        "user_id": INTEGER,
        "bounty_amount": INTEGER,
    }
)
POST_UPDATES = build_schema({"exported_at": TIME, "deletion_date": TIME}, after=POSTS)
USER_SNAPSHOTS = build_schema(
    {
        "id": INTEGER,
        "display_name": TEXT,
        "reputation": INTEGER,
        "location": TEXT,
        "exported_at": TIME,
    }
)
EXPORT_RECORDS = build_schema(
    {"file_name": TEXT, "record_no": INTEGER, "source_table": TEXT, "csv_text": TEXT}
)
# An optional column of export records: files that share its value have the same header. The loader
# then looks up a few distinct headers instead of one for each of what may be millions of files.
LAYOUT_KEY = "layout_key"
# Another optional one: true for a single line after a quote that never closes, which cannot be trusted.
IS_LOOSE = "is_loose"
# And a third: true for record 0. Where it is constant, a reader of headers skips that part of the plan.
IS_HEADER = "is_header"

TABLES = {
    "posts": POSTS,
    "site_users": USERS,
    "post_comments": COMMENTS,
    "badges": BADGES,
    "votes": VOTES,
    "post_updates": POST_UPDATES,
    "user_snapshots": USER_SNAPSHOTS,
    "export_records": EXPORT_RECORDS,
}


def header_name(column: str) -> str:
    """How a CSV header spells a column: ``owner_user_id`` is ``OwnerUserId``."""
    return "".join(part[:1].upper() + part[1:] for part in column.split("_"))


@dataclass(frozen=True)
class ExportSource:
    """One kind of CSV file. A file whose header lacks a ``required`` column cannot be loaded."""

    name: str
    table: str
    schema: StructType
    required: tuple[str, ...]
    header_of: Callable[[str], str] = header_name

    @property
    def kinds(self) -> dict[str, str]:
        """The name of each column's type, such as ``bigint``."""
        return {field.name: field.dataType.simpleString() for field in self.schema}

    def columns_of(self, kind: str) -> list[str]:
        """The columns of one type."""
        return [name for name, own_kind in self.kinds.items() if own_kind == kind]

    def required_only(self) -> "ExportSource":
        """The same source without its optional columns."""
        return replace(
            self, schema=StructType([self.schema[name] for name in self.required])
        )


# The required columns are those that the five core reports read.
POSTS_CSV = ExportSource(
    "Posts",
    "posts",
    POSTS,
    (
        "id",
        "post_type_id",
        "creation_date",
        "owner_user_id",
        "view_count",
        "title",
        "comment_count",
    ),
)
USERS_CSV = ExportSource(
    "Users", "site_users", USERS, ("id", "display_name", "reputation", "location")
)
COMMENTS_CSV = ExportSource("Comments", "post_comments", COMMENTS, ("post_id", "score"))
BADGES_CSV = ExportSource("Badges", "badges", BADGES, ("name", "date"))
VOTES_CSV = ExportSource(
    "Votes", "votes", VOTES, ("post_id", "vote_type_id", "creation_date")
)

EXPORT_SOURCES = (POSTS_CSV, USERS_CSV, COMMENTS_CSV, BADGES_CSV, VOTES_CSV)
