"""DuckDB reference queries for the loading jobs. Tests compare each job's output with its query's result."""

from askmill.functions.duckdb_sql import integer, timestamp

# Split each data record into fields and attach its header names. Either array is null if its quoting is malformed.
_SPLIT_FIELDS_CTES = """
split AS (
    SELECT *, CASE
        WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",]*),)*')
        THEN list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: replace(regexp_replace(field, '(?s)^"(.*)"$', '\\1'), '""', '"')
        )
    END AS fields
    FROM export_records
),
headers AS (SELECT file_name, source_table, fields AS names FROM split WHERE record_no = 0),
records AS (
    SELECT * FROM split LEFT JOIN headers USING (file_name, source_table) WHERE record_no <> 0
)"""

_VALIDATED_RECORDS_CTES = f"""{_SPLIT_FIELDS_CTES},
sources(source_table, required) AS (VALUES
    ('Posts', [
        'Id', 'PostTypeId', 'CreationDate', 'OwnerUserId', 'ViewCount', 'Title', 'CommentCount'
    ]),
    ('Users', ['Id', 'DisplayName', 'Reputation', 'Location']),
    ('Comments', ['PostId', 'Score']),
    ('Badges', ['Name', 'Date']),
    ('Votes', ['PostId', 'VoteTypeId', 'CreationDate'])
),
judged AS (
    SELECT *, CASE
        WHEN names IS NULL OR NOT list_has_all(names, required) THEN 'missing_column'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
    END AS rejection
    FROM records JOIN sources USING (source_table)
),
loaded AS (SELECT * FROM judged WHERE rejection IS NULL)"""

_CELLS_CTES = f"""{_VALIDATED_RECORDS_CTES},
texts AS (
    SELECT file_name, record_no, source_table, column_name,
           nullif(fields[list_position(names, column_name)], '') AS text
    FROM (SELECT *, unnest(required) AS column_name FROM loaded)
),
cells AS (
    SELECT *, CASE
        WHEN column_name IN ('Title', 'DisplayName', 'Location', 'Name') THEN text IS NOT NULL
        WHEN column_name IN ('CreationDate', 'Date') THEN {timestamp("text")} IS NOT NULL
        ELSE {integer("text")} IS NOT NULL
    END AS is_filled
    FROM texts
)"""


def field(header: str) -> str:
    """Return a SQL expression for the field with the given header name, treating an empty string as null."""
    return f"nullif(fields[list_position(names, '{header}')], '')"


def build_well_formed_records_sql(source: str) -> str:
    """Return a subquery for a source's records that have valid quoting and match their header's field count."""
    return f"""(
        WITH {_SPLIT_FIELDS_CTES}
        SELECT * FROM records WHERE source_table = '{source}' AND len(fields) = len(names)
    )"""


LOAD_EXPORT_TABLES = f"""
WITH {_CELLS_CTES}
SELECT source_table, column_name,
       (SELECT count(*) FROM loaded WHERE source_table = wanted.source_table) AS loaded_rows,
       (SELECT count(rejection) FROM judged WHERE source_table = wanted.source_table)
           AS rejected_rows,
       (SELECT count(*) FROM cells
        WHERE source_table = wanted.source_table AND column_name = wanted.column_name AND is_filled)
           AS filled_rows
FROM (SELECT source_table, unnest(required) AS column_name FROM sources) AS wanted
"""

LOAD_EXPORT_ALL_COLUMNS = f"""
WITH {_VALIDATED_RECORDS_CTES},
stored AS (
    SELECT source_table, column_name, CASE
        WHEN NOT list_contains(required, column_name) THEN 'string'
        WHEN column_name IN ('Title', 'DisplayName', 'Location', 'Name') THEN 'string'
        WHEN column_name IN ('CreationDate', 'Date') THEN 'timestamp_ntz'
        ELSE 'bigint'
    END AS stored_type
    FROM (
        SELECT source_table, required, unnest(required) AS column_name FROM sources
        UNION
        SELECT source_table, required, unnest(names)
        FROM headers JOIN sources USING (source_table) WHERE list_has_all(names, required)
    )
    WHERE column_name <> ''
),
cells AS (
    SELECT source_table, column_name, stored_type, record_no,
           nullif(fields[list_position(names, column_name)], '') AS text,
           CASE stored_type
               WHEN 'bigint' THEN ({integer("text")})::VARCHAR
               WHEN 'timestamp_ntz' THEN ({timestamp("text")})::VARCHAR
               ELSE text
           END AS value
    FROM stored LEFT JOIN loaded USING (source_table)
)
SELECT source_table, column_name, stored_type, count(record_no) AS stored_rows, count(value) AS filled_rows,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN stored_type = 'string' THEN coalesce(sum(length(value)), 0)::BIGINT END AS characters
FROM cells GROUP BY source_table, column_name, stored_type
"""

LOAD_POSTS_CSV = f"""
WITH {_VALIDATED_RECORDS_CTES}
SELECT {integer(field("Id"))} AS id,
       {integer(field("PostTypeId"))} AS post_type_id,
       {timestamp(field("CreationDate"))} AS creation_date,
       {integer(field("OwnerUserId"))} AS owner_user_id,
       {integer(field("ViewCount"))} AS view_count,
       {field("Title")} AS title,
       {integer(field("CommentCount"))} AS comment_count
FROM loaded WHERE source_table = 'Posts'
"""

LOAD_USERS_CSV = f"""
WITH {_VALIDATED_RECORDS_CTES}
SELECT *, CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS id_copies
FROM (
    SELECT {integer(field("Id"))} AS id,
           {field("DisplayName")} AS display_name,
           {integer(field("Reputation"))} AS reputation,
           {field("Location")} AS location
    FROM loaded WHERE source_table = 'Users'
)
"""

LOAD_ACTIVITY_CSV = f"""
WITH {_VALIDATED_RECORDS_CTES}
SELECT source_table, {integer(field("PostId"))} AS post_id, {integer(field("Score"))} AS score
FROM loaded WHERE source_table = 'Comments'
UNION ALL BY NAME
SELECT source_table, {field("Name")} AS name, {timestamp(field("Date"))} AS date
FROM loaded WHERE source_table = 'Badges'
UNION ALL BY NAME
SELECT source_table, {integer(field("PostId"))} AS post_id,
       {integer(field("VoteTypeId"))} AS vote_type_id,
       {timestamp(field("CreationDate"))} AS creation_date
FROM loaded WHERE source_table = 'Votes'
"""

EXPORT_REJECTS = f"""
WITH {_CELLS_CTES}
SELECT file_name, record_no, coalesce(rejection, 'bad_value') AS reason, csv_text
FROM judged
WHERE rejection IS NOT NULL OR EXISTS (
    SELECT 1 FROM cells
    WHERE file_name = judged.file_name AND record_no = judged.record_no
      AND text IS NOT NULL AND NOT is_filled
)
"""

INFER_EXPORT_SCHEMA = rf"""
WITH {_SPLIT_FIELDS_CTES},
cells AS (
    SELECT source_table, column_name, fields[list_position(names, column_name)] AS text
    FROM (
        SELECT *, unnest(list_distinct(names)) AS column_name
        FROM records WHERE len(fields) = len(names)
    )
    UNION ALL
    SELECT source_table, unnest(names), NULL FROM headers
),
counted AS (
    SELECT source_table, column_name,
           count(*) FILTER (text <> '') AS filled_fields,
           count(*) FILTER (text = '') AS empty_fields,
           count({integer("text")}) AS integer_fields,
           count({timestamp("text")}) AS timestamp_fields,
           count(*) FILTER (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               AS numbers,
           count(*) FILTER (lower(text) IN ('true', 'false')) AS flags
    FROM cells GROUP BY ALL
)
SELECT source_table, column_name,
       CASE filled_fields
           WHEN 0 THEN 'string'
           WHEN integer_fields THEN 'bigint'
           WHEN numbers THEN 'double'
           WHEN flags THEN 'boolean'
           WHEN timestamp_fields THEN 'timestamp_ntz'
           ELSE 'string'
       END AS inferred_type,
       filled_fields, empty_fields, integer_fields, timestamp_fields
FROM counted
"""

POSTS_CSV_ROUND_TRIP = """
SELECT id, post_type_id, creation_date, owner_user_id, view_count, nullif(title, '') AS title,
       comment_count
FROM posts
"""

# Prepend these CTEs to a query to expose the export's rows under the five main table names.
EXPORTED_TABLES = f"""
WITH posts AS ({LOAD_POSTS_CSV}),
site_users AS ({LOAD_USERS_CSV}),
activity AS ({LOAD_ACTIVITY_CSV}),
post_comments AS (SELECT post_id, score FROM activity WHERE source_table = 'Comments'),
badges AS (SELECT name, date FROM activity WHERE source_table = 'Badges'),
votes AS (SELECT post_id, vote_type_id, creation_date FROM activity WHERE source_table = 'Votes')
"""
