"""Queries on music tracks."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.tracks import insert_new_tracks, load_tracks, run_tracks_job
from tallyhouse.operators.bloom import build_bloom_filter, might_contain
from tallyhouse.operators.keys import deduplicate_keep_first
from tallyhouse.operators.summaries import compute_field_statistics, count_frequencies
from tallyhouse.plans.output import create_warehouse
from tallyhouse.reports.profile import TopNSpec
from tallyhouse.reports.tracks import (
    RECENT_SHORTEST,
    SHORTEST,
    filter_complete_records,
    estimate_distinct_counts,
    classify_insert_outcomes,
    find_discarded_values,
    find_near_duplicates,
)
from tallyhouse.schemas import TRACK_KEY, TRACKS
from tallyhouse.sources.dataset import read_table


def tracks_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the track files, export two top-N lists, and report tempo statistics and genre counts.

    Returns one row per entry in the ``shortest``, ``recent``, ``tempo`` and ``genre`` sections.
    """
    return run_tracks_job(
        create_warehouse(spark, data_dir, output_dir),
        *read_track_files(spark, data_dir),
    )


def tracks_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the text files, then the pickle files, into the track table and return the table.

    The first complete record for each new (artist, song, year) is inserted, with consecutive ids in
    arrival order. Existing rows are never updated, so the load is idempotent.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(TRACKS)
    load_tracks(table, *read_track_files(spark, data_dir))
    return table.read()


def tracks_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the track feed to the earliest complete record per key, with its copy count."""
    return deduplicate_keep_first(
        filter_complete_records(_read_incoming_tracks(spark, data_dir)),
        TRACK_KEY,
        ["seq"],
    )


def tracks_insert_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming tracks whose keys are not in the table, and return the inserted rows.

    For each key, the complete record with the lowest ``seq`` is kept. Skipped records do not
    consume ids.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(TRACKS)
    return insert_new_tracks(table, _read_incoming_tracks(spark, data_dir))


def tracks_insert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each incoming record would be inserted, or why it would be skipped.

    The outcome is ``incomplete``, ``stored`` (see ``stored_id``), ``repeated`` (see ``first_seq``)
    or ``inserted``.
    """
    return classify_insert_outcomes(
        _stored(spark, data_dir), _read_incoming_tracks(spark, data_dir)
    )


def tracks_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys whose skipped duplicates in the track feed conflict with the retained record.

    Returns one row per key, counting the skipped records that differ in duration, tempo or genre.
    """
    return find_discarded_values(
        _stored(spark, data_dir), _read_incoming_tracks(spark, data_dir)
    )


def check_track_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored near-duplicates whose keys differ only in case, whitespace or Unicode form."""
    return find_near_duplicates(_stored(spark, data_dir))


def tracks_shortest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: TopNSpec = SHORTEST,
) -> DataFrame:
    """Export the 26 shortest tracks."""
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return warehouse.export_list(
        "tracks_shortest", top.of(_stored(spark, data_dir)), top.limit
    )


def tracks_recent_shortest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: TopNSpec = RECENT_SHORTEST,
) -> DataFrame:
    """Export the 31 shortest tracks released after 2010."""
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return warehouse.export_list(
        "tracks_recent", top.of(_stored(spark, data_dir)), top.limit
    )


def tracks_tempo_stats(
    spark: SparkSession, data_dir: str, field: str = "tempo"
) -> DataFrame:
    """Return one row with the sum, min, max and mean of ``field`` (tempo by default)."""
    return compute_field_statistics(_stored(spark, data_dir), [field]).drop(
        "field", "filled"
    )


def tracks_genre_frequency(
    spark: SparkSession, data_dir: str, field: str = "genre"
) -> DataFrame:
    """Count tracks per value of ``field`` (by default the full, unsplit genre string)."""
    return count_frequencies(_stored(spark, data_dir), field, field, "track_count")


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts after merging the feed, per year and overall."""
    return estimate_distinct_counts(
        _stored(spark, data_dir), _read_incoming_tracks(spark, data_dir)
    )


def approx_stored_track_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of the stored keys and flag incoming records that may already exist.

    If ``maybe_stored`` is false, the track is guaranteed to be new and needs no table lookup.
    """
    bloom_filter = build_bloom_filter(_stored(spark, data_dir), TRACK_KEY)
    published_filter = create_warehouse(spark, data_dir, output_dir).publish(
        "track_key_filter", bloom_filter
    )
    valid_df = filter_complete_records(_read_incoming_tracks(spark, data_dir))
    flagged_df = might_contain(
        valid_df, published_filter, TRACK_KEY, "maybe_stored", spread_by=["seq"]
    )
    return flagged_df.select("seq", "maybe_stored")


def read_track_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the text and pickle input files for tracks."""
    return (
        read_table(spark, data_dir, "track_text_files"),
        read_table(spark, data_dir, "track_pickle_files"),
    )


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_tracks")


def _read_incoming_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_tracks")


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_INCOMING_CTE = """
WITH offers AS (
    SELECT o.* EXCLUDE (received_at), s.id AS stored_id,
           min(seq) OVER (PARTITION BY artist, song, year) AS first_seq,
           count(*) OVER (PARTITION BY artist, song, year) AS copies
    FROM incoming_tracks o LEFT JOIN stored_tracks s USING (artist, song, year)
    WHERE artist <> '' AND song <> '' AND year <> 0
)"""

DEDUPLICATED_INCOMING_SQL = f"""{_INCOMING_CTE}
SELECT * EXCLUDE (stored_id, first_seq) FROM offers WHERE seq = first_seq"""

INSERTED_TRACKS_SQL = f"""{_INCOMING_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM stored_tracks) + row_number() OVER (ORDER BY seq) AS id,
       * EXCLUDE (stored_id, first_seq, copies)
FROM offers WHERE seq = first_seq AND stored_id IS NULL"""

INSERT_OUTCOMES_SQL = f"""{_INCOMING_CTE}
SELECT seq,
       CASE WHEN first_seq IS NULL THEN 'incomplete' WHEN stored_id IS NOT NULL THEN 'stored'
            WHEN first_seq < seq THEN 'repeated' ELSE 'inserted' END AS outcome,
       stored_id, CASE WHEN stored_id IS NULL THEN first_seq END AS first_seq
FROM incoming_tracks LEFT JOIN offers USING (seq)"""

DISCARDED_VALUES_SQL = f"""{_INCOMING_CTE}, winners AS (
    SELECT artist, song, year, duration_ms, tempo, genre, NULL AS seq FROM stored_tracks
    UNION ALL
    SELECT artist, song, year, duration_ms, tempo, genre, seq FROM offers
    WHERE seq = first_seq AND stored_id IS NULL
)
SELECT artist, song, year, w.seq IS NULL AS is_stored, count(*) AS skipped,
       count(*) FILTER (o.duration_ms IS DISTINCT FROM w.duration_ms) AS other_duration,
       count(*) FILTER (o.tempo IS DISTINCT FROM w.tempo) AS other_tempo,
       count(*) FILTER (o.genre IS DISTINCT FROM w.genre) AS other_genre
FROM offers o JOIN winners w USING (artist, song, year)
WHERE o.seq IS DISTINCT FROM w.seq
GROUP BY artist, song, year, w.seq HAVING other_duration + other_tempo + other_genre > 0"""

SHORTEST_SQL = """
SELECT row_number() OVER (ORDER BY duration_ms NULLS FIRST, id) AS pos, *
FROM stored_tracks QUALIFY pos <= 26"""

RECENT_SHORTEST_SQL = """
SELECT row_number() OVER (ORDER BY duration_ms NULLS FIRST, id) AS pos, *
FROM stored_tracks WHERE year > 2010 QUALIFY pos <= 31"""

TEMPO_STATS_SQL = """
SELECT sum(tempo) AS total, min(tempo) AS minimum, max(tempo) AS maximum, avg(tempo) AS mean
FROM stored_tracks"""

GENRE_FREQUENCY_SQL = (
    "SELECT genre, count(*) AS track_count FROM stored_tracks GROUP BY genre"
)
