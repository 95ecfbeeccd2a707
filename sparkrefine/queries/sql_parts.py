"""DuckDB SQL expressions and subqueries shared by multiple queries."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE = r"\t-\r\x{85}\p{Z}"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def label_key(label: str) -> str:
    """Return SQL that normalises a label by removing punctuation, trimming and lowercasing."""
    return (
        "lower("
        + trimmed(
            rf"regexp_replace({label}, '[^\p{{L}}\p{{M}}\p{{Nd}}_{WHITESPACE}]', '', 'g')"
        )
        + ")"
    )


def last_segment(path: str) -> str:
    """Return SQL that extracts the last segment of a slash-separated path."""
    return f"string_split({path}, '/')[-1]"


def fields_hash(*fields: str) -> str:
    """Return SQL for the SHA-256 hash of the fields joined by '||', treating nulls as empty strings."""
    return (
        "sha256("
        + " || '||' || ".join(f"coalesce(({field})::VARCHAR, '')" for field in fields)
        + ")"
    )


def distinct_text(values: str) -> str:
    """Return SQL that joins a list's distinct non-null elements with commas, in first-seen order."""
    deduplicated = f"list_filter({values}, lambda x, i: x IS NOT NULL AND list_position({values}, x) = i)"
    return f"coalesce(array_to_string({deduplicated}, ','), '')"


def parse_dashed_date(text: str) -> str:
    """Return SQL that parses a yyyy-M-d string as a date, yielding null for invalid input."""
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


LOAD_TIME = "TIMESTAMP '2024-07-08 00:00:00'"
EARLIER_LOAD_TIME = "TIMESTAMP '2024-06-24 00:00:00'"

WRONG_DEAL_TYPE = f"lower({trimmed('type')}) IS DISTINCT FROM 'deal brief'"
PROFILE_HASH = fields_hash("name", "job_title", "email", "admitted", "bio")

DATED_FILES = r"""(
    SELECT *, CASE WHEN regexp_full_match(batch_day, '\d{8}') AND batch_day NOT LIKE '0000%'
                   THEN try_strptime(batch_day, '%Y%m%d')::DATE END AS batch_date
    FROM listing_files)"""

DATED_ROWS = f"(SELECT r.*, f.batch_date FROM listing_rows r LEFT JOIN {DATED_FILES} f USING (file_id))"

FACTS = f"""(
    SELECT coalesce(id, 0) AS id, coalesce(title, '') AS title, coalesce(price, 0)::DECIMAL(12,2) AS price,
           coalesce(sales, 0) AS sales, free_shipping, if(NOT isnan(rating), rating, 0) AS rating, batch_date,
           coalesce(r.price::DECIMAL(23,2) * r.sales, 0)::DECIMAL(23,2) AS revenue, file_id,
           strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month
    FROM {DATED_ROWS} r)"""

SELLER_RANKS = f"""(
    SELECT *, row_number() OVER (ORDER BY revenue DESC, id) AS row_num
    FROM (SELECT id, count(*) AS n_rows, sum(revenue) AS revenue FROM {FACTS} GROUP BY id))"""

RECORDS_WITH_ID = f"""(
    SELECT * FROM (SELECT * REPLACE ({last_segment("id")} AS id), {PROFILE_HASH} AS hash_cols FROM profile_crawls)
    WHERE id <> '')"""

CURRENT_PROFILES = f"""(
    SELECT * FROM {RECORDS_WITH_ID} QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1)"""

PROFILE_SNAPSHOTS = f"""(
    SELECT * FROM {RECORDS_WITH_ID}
    QUALIFY row_number() OVER (PARTITION BY id, crawl_date ORDER BY record_id DESC) = 1)"""

VALID_DOCUMENTS = """(
    WITH documents AS (SELECT file_no, if(json_valid(body), body, 'null') AS body FROM profile_files),
    objects AS (SELECT file_no, unnest(json_extract(body, '$[*]')) AS item FROM documents),
    fields AS (
        SELECT file_no, field, json_extract(item, '$.' || field) AS content
        FROM (SELECT *, unnest(['id', 'url', 'name', 'job_title', 'email', 'admitted', 'bio',
                                'locations', 'practices', 'awards']) AS field FROM objects)),
    flawed AS (
        SELECT file_no FROM objects WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
        UNION
        SELECT file_no FROM fields WHERE json_type(content) <> 'NULL' AND NOT CASE
            WHEN field = 'admitted'
                THEN json_type(content) IN ('BIGINT', 'UBIGINT') AND try_cast(content AS INTEGER) IS NOT NULL
            WHEN field IN ('locations', 'practices', 'awards')
                THEN json_type(content) = 'ARRAY' AND list_has_all(['NULL', 'VARCHAR'], json_type(content, '$[*]'))
            ELSE json_type(content) = 'VARCHAR' END)
    SELECT * FROM documents ANTI JOIN flawed USING (file_no) WHERE json_type(body) = 'ARRAY')"""

PROFILE_JSON_SCHEMA = """{"id": "VARCHAR", "url": "VARCHAR", "name": "VARCHAR", "job_title": "VARCHAR",
    "email": "VARCHAR", "admitted": "INTEGER", "bio": "VARCHAR",
    "locations": ["VARCHAR"], "practices": ["VARCHAR"], "awards": ["VARCHAR"]}"""

LATEST_CRAWL = f"""(
    SELECT profile.* FROM (SELECT unnest(from_json(body, '[{PROFILE_JSON_SCHEMA}]')) AS profile FROM {VALID_DOCUMENTS}))"""
