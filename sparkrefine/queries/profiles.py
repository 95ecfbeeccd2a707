"""Queries over the crawled lawyer profiles."""

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.operators.text import id_from_path
from sparkrefine.plans import profile_crawls, profile_merges, profiles
from sparkrefine.plans.field_inventory import field_inventory
from sparkrefine.queries import inputs, sql_parts
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.sinks import write_parquet
from sparkrefine.sources.tables import read_repartitioned, read_table
from sparkrefine.workspace import new_scratch_path


def profiles_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crawl's records with a load timestamp, quarantining malformed documents."""
    parsed = profiles.parse_documents(
        read_repartitioned(spark, data_dir, "profile_files")
    )
    write_parquet(
        profiles.rejected_documents(parsed),
        new_scratch_path(spark, "rejected-profiles"),
    )
    return profiles.profiles_raw(profiles.accepted_records(parsed), inputs.LOAD_TIME)


PROFILES_RAW_SQL = f"SELECT *, {sql_parts.LOAD_TIME} AS syncstartdatetime FROM {sql_parts.LATEST_CRAWL}"


def profiles_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest crawl by short ID, drop array columns and add a change detection hash."""
    return profiles.profiles_header(
        inputs.latest_crawl(spark, data_dir), inputs.LOAD_TIME
    )


PROFILES_HEADER_SQL = f"""
SELECT id, url, name, job_title, email, admitted, bio, {sql_parts.PROFILE_HASH} AS hash_cols,
       {sql_parts.LOAD_TIME} AS syncstartdatetime
FROM (SELECT * REPLACE ({sql_parts.last_segment("id")} AS id) FROM {sql_parts.LATEST_CRAWL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY url, name, job_title, email, admitted, bio) = 1
"""


def profile_location_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest crawl's locations into rows with raw and normalised values."""
    return profiles.profile_locations(inputs.latest_crawl(spark, data_dir))


PROFILE_LOCATION_LINES_SQL = f"""
SELECT id, place AS locations, place AS locations_raw, {sql_parts.label_key("place")} AS locations_norm
FROM (SELECT {sql_parts.last_segment("id")} AS id, unnest(if(len(locations) > 0, locations, [NULL])) AS place
      FROM {sql_parts.LATEST_CRAWL})
"""


def profile_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode historical locations, practices and awards into rows with raw and normalised values."""
    records = id_from_path(read_table(spark, data_dir, "profile_crawls"), "id")
    exploded = profiles.explode_list_columns(
        records, ["record_id", "id"], ["locations", "practices", "awards"]
    )
    return exploded.select(
        "record_id", "list_name", "pos", "id", "value_raw", "value_norm"
    )


PROFILE_LIST_LINES_SQL = f"""
WITH lists AS (
    SELECT record_id, id, unnest(['locations', 'practices', 'awards']) AS list_name,
           unnest([locations, practices, awards]) AS items
    FROM profile_crawls),
lines AS (SELECT *, unnest(if(len(items) > 0, generate_series(1, len(items)), [0]))::INTEGER AS pos FROM lists)
SELECT record_id, list_name, pos, {sql_parts.last_segment("id")} AS id, items[pos] AS value_raw,
       {sql_parts.label_key("items[pos]")} AS value_norm
FROM lines
"""


def profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical profile headers, upsert the latest crawl and return each row's merge action."""
    table = KeyedTable(
        spark, new_scratch_path(spark, "profile-headers"), profile_merges.HEADER_KEY
    )
    table.replace_all(
        profile_merges.headers_from_crawls(
            read_table(spark, data_dir, "profile_crawls")
        )
    )
    return profile_merges.merge_headers(table, profiles_header(spark, data_dir))


PROFILES_UPSERT_SQL = f"""
WITH stored AS (
    SELECT id, url, name, job_title, email, admitted, bio, hash_cols, crawl_date::TIMESTAMP AS syncstartdatetime
    FROM {sql_parts.CURRENT_PROFILES}),
incoming AS (SELECT * FROM ({PROFILES_HEADER_SQL}) WHERE id <> '')
SELECT incoming.*, if(stored.id IS NULL, 'inserted', 'updated') AS merge_action
FROM incoming LEFT JOIN stored ON stored.id = incoming.id WHERE stored.hash_cols IS DISTINCT FROM incoming.hash_cols
UNION ALL
SELECT stored.*, if(incoming.id IS NULL, 'absent', 'unchanged')
FROM stored LEFT JOIN incoming ON stored.id = incoming.id
WHERE incoming.id IS NULL OR stored.hash_cols = incoming.hash_cols
"""


def profile_location_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical locations, sync them with the latest crawl and return each row's merge action."""
    table = KeyedTable(
        spark, new_scratch_path(spark, "profile-locations"), profile_merges.LOCATION_KEY
    )
    table.replace_all(
        profile_merges.locations_from_crawls(
            read_table(spark, data_dir, "profile_crawls")
        )
    )
    return profile_merges.sync_locations(table, profile_location_lines(spark, data_dir))


PROFILE_LOCATION_SYNC_SQL = f"""
WITH incoming AS (SELECT id, locations_norm, TRUE AS came_in FROM ({PROFILE_LOCATION_LINES_SQL}) WHERE id <> ''),
stored AS (
    SELECT id, {sql_parts.label_key("unnest(locations)")} AS locations_norm, FALSE
    FROM {sql_parts.CURRENT_PROFILES})
SELECT id, locations_norm,
       CASE WHEN bool_and(came_in) THEN 'added' WHEN bool_or(came_in) THEN 'kept'
            WHEN id IN (SELECT id FROM incoming) THEN 'removed' ELSE 'untouched' END AS merge_action
FROM (FROM incoming UNION ALL FROM stored) WHERE locations_norm <> '' GROUP BY id, locations_norm
"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each profile's version history (SCD Type 2) across crawls."""
    return profile_crawls.version_history(read_table(spark, data_dir, "profile_crawls"))


PROFILE_HISTORY_SQL = f"""
SELECT id, (row_number() OVER timeline)::INTEGER AS version_no, crawl_date AS valid_from,
       lead(crawl_date) OVER timeline AS valid_to, name, job_title, email, hash_cols
FROM (SELECT * FROM {sql_parts.PROFILE_SNAPSHOTS}
      QUALIFY hash_cols IS DISTINCT FROM lag(hash_cols) OVER (PARTITION BY id ORDER BY crawl_date))
WINDOW timeline AS (PARTITION BY id ORDER BY crawl_date)
"""


def profile_crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged profiles between consecutive crawls."""
    return profile_crawls.crawl_churn(read_table(spark, data_dir, "profile_crawls"))


PROFILE_CRAWL_CHURN_SQL = f"""
WITH seen AS (SELECT *, dense_rank() OVER (ORDER BY crawl_date) AS crawl_no FROM {sql_parts.PROFILE_SNAPSHOTS})
SELECT max(later.crawl_date) AS crawl_date, count(later.id) AS n_profiles,
       count(*) FILTER (earlier.id IS NULL) AS n_added, count(*) FILTER (later.id IS NULL) AS n_removed,
       count(*) FILTER (later.hash_cols <> earlier.hash_cols) AS n_changed,
       count(*) FILTER (later.hash_cols = earlier.hash_cols) AS n_unchanged
FROM seen later FULL JOIN seen earlier ON earlier.id = later.id AND earlier.crawl_no + 1 = later.crawl_no
GROUP BY coalesce(later.crawl_no, earlier.crawl_no + 1) HAVING count(later.id) > 0
"""


def office_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per crawl and normalised office name."""
    return profile_crawls.office_headcount(
        read_table(spark, data_dir, "profile_crawls")
    )


OFFICE_HEADCOUNT_SQL = f"""
WITH listed AS (
    SELECT crawl_date, id, [x FOR x IN locations IF {sql_parts.label_key("x")} <> ''] AS places
    FROM {sql_parts.PROFILE_SNAPSHOTS})
SELECT crawl_date, {sql_parts.label_key("place")} AS locations_norm, count(DISTINCT id) AS n_profiles,
       count(DISTINCT place) AS n_spellings
FROM (SELECT *, unnest(if(len(places) > 0, places, [NULL])) AS place FROM listed) GROUP BY ALL
"""


def profile_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster short IDs linked by shared email addresses to identify the same person across renames."""
    return profile_crawls.identity_clusters(
        read_table(spark, data_dir, "profile_crawls")
    )


PROFILE_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE addresses AS (
    SELECT DISTINCT id, nullif(lower({sql_parts.trimmed("email")}), '') AS email
    FROM {sql_parts.RECORDS_WITH_ID}),
reached AS (
    SELECT id, id AS other FROM addresses
    UNION
    SELECT reached.id, b.id FROM reached JOIN addresses a ON a.id = reached.other JOIN addresses b USING (email))
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
"""


def profile_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type in the latest crawl, including fields not in the schema."""
    return field_inventory(read_repartitioned(spark, data_dir, "profile_files"))


PROFILE_FIELD_INVENTORY_SQL = """
WITH RECURSIVE documents AS (SELECT file_no, if(json_valid(body), body, 'null') AS body FROM profile_files),
records AS (
    SELECT file_no, unnest(json_extract(body, '$[*]')) AS item,
           generate_subscripts(json_extract(body, '$[*]'), 1) AS record_no
    FROM documents WHERE json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))),
walk AS (
    SELECT file_no, record_no, []::VARCHAR[] AS place, NULL::VARCHAR AS field_path, item FROM records
    UNION ALL
    SELECT file_no, record_no, list_append(place, child.key),
           if(json_type(item) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, child.key)), child.value
    FROM walk, json_each(item) child WHERE json_type(item) IN ('ARRAY', 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY file_no, record_no, place, child.key ORDER BY child.id DESC) = 1)
SELECT field_path,
       CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(item) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(item)), 'null') END AS json_type,
       count(*) AS n_values, count(DISTINCT (file_no, record_no)) AS n_records, count(DISTINCT file_no) AS n_files,
       min(file_no) AS first_file_no
FROM walk WHERE field_path IS NOT NULL GROUP BY ALL
"""
