"""Reports on the track table and incoming track records.

A track's key is (artist, song, year), compared exactly. Incoming records are ordered by ``seq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, struct, xxhash64

from tallyhouse.functions.text import fold_spelling
from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.operators.skew import lookup_join
from tallyhouse.reports.profile import ProfileSpec, TopNSpec
from tallyhouse.schemas import TRACK_FIELDS, TRACK_KEY
from tallyhouse.storage.scratch import stage

SHORTEST = TopNSpec("duration_ms", 26)
RECENT_SHORTEST = TopNSpec("duration_ms", 31, "year > 2010")
TRACK_PROFILE = ProfileSpec(
    label="song",
    top_lists={"shortest": SHORTEST, "recent": RECENT_SHORTEST},
    statistics_field="tempo",
    frequency_field="genre",
)

# With 2**14 registers, a distinct count has a standard error of about 0.8%.
_SKETCH_BITS = 14


def has_complete_key() -> Column:
    """Check that no key column is null, empty or 0. Whitespace-only strings are valid."""
    return expr("artist != '' AND song != '' AND year != 0")


def filter_complete_records(incoming_df: DataFrame) -> DataFrame:
    """Return ``seq`` and the track fields for incoming records with a complete key."""
    return incoming_df.filter(has_complete_key()).select("seq", *TRACK_FIELDS)


def classify_insert_outcomes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Classify each incoming record as ``incomplete``, ``stored``, ``repeated`` or ``inserted``."""
    valid_df = filter_complete_records(incoming_df).select("seq", *TRACK_KEY)
    keys_df = (
        valid_df.unionByName(
            stored_df.select("id", *TRACK_KEY), allowMissingColumns=True
        )
        .groupBy(*TRACK_KEY)
        .agg(expr("min(id) AS stored_id"), expr("min(seq) AS first_seq"))
        .filter("first_seq IS NOT NULL")
    )
    classified_df = lookup_join(
        valid_df, keys_df, TRACK_KEY, "inner", spread_by=["seq"]
    ).selectExpr(
        "seq",
        """CASE WHEN stored_id IS NOT NULL THEN 'stored'
                WHEN seq > first_seq THEN 'repeated'
                ELSE 'inserted' END AS outcome""",
        "stored_id",
        "if(stored_id IS NULL, first_seq, NULL) AS first_seq",
    )
    incomplete_df = incoming_df.filter(~has_complete_key().eqNullSafe(True))
    return classified_df.unionByName(
        incomplete_df.selectExpr("seq", "'incomplete' AS outcome"),
        allowMissingColumns=True,
    )


def find_discarded_values(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Find keys whose skipped duplicates differ from the retained record, with counts per field."""
    compared_fields = {"duration": "duration_ms", "tempo": "tempo", "genre": "genre"}
    valid_df = filter_complete_records(incoming_df)
    # Stored rows have a null seq, which sorts first, so they take precedence over incoming records.
    retained_df = (
        valid_df.unionByName(stored_df.select(*TRACK_FIELDS), allowMissingColumns=True)
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(struct("seq", *compared_fields.values())).alias("kept"),
            count("*").alias("rows"),
        )
        .filter("rows > 1")
    )
    return (
        lookup_join(valid_df, retained_df, TRACK_KEY, "inner", spread_by=["seq"])
        .filter("NOT seq <=> kept.seq")
        .groupBy(*TRACK_KEY, expr("kept.seq IS NULL AS is_stored"))
        .agg(
            count("*").alias("skipped"),
            *(
                expr(f"count_if(NOT {field} <=> kept.{field}) AS other_{name}")
                for name, field in compared_fields.items()
            ),
        )
        .filter("other_duration + other_tempo + other_genre > 0")
    )


def find_near_duplicates(tracks: DataFrame) -> DataFrame:
    """Return tracks whose keys differ only in case, surrounding whitespace or Unicode form."""
    normalized_df = stage(
        tracks.select(
            "id",
            *TRACK_KEY,
            fold_spelling(col("artist")).alias("folded_artist"),
            fold_spelling(col("song")).alias("folded_song"),
        )
    )
    key_cols = ["folded_artist", "folded_song", "year"]
    groups_df = find_duplicate_keys(
        normalized_df, key_cols, F.min("id").alias("first_id")
    )
    return lookup_join(
        normalized_df, groups_df, key_cols, "inner", spread_by=["id"]
    ).selectExpr("id", *TRACK_KEY, "first_id", "occurrences AS group_size")


def estimate_distinct_counts(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Estimate distinct track and artist counts after a merge, per year and for ``all`` years.

    A single scan builds HyperLogLog sketches per year, which are merged for the overall counts.
    """
    combined_df = (
        stored_df.select(*TRACK_KEY)
        .union(incoming_df.select(*TRACK_KEY))
        .filter(has_complete_key())
    )
    yearly_df = combined_df.groupBy("year").agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64(*TRACK_KEY), _SKETCH_BITS).alias("tracks"),
        hll_sketch_agg(xxhash64("artist"), _SKETCH_BITS).alias("artists"),
    )
    periods_df = yearly_df.withColumn(
        "period", expr("explode(array(string(year), 'all'))")
    )
    return periods_df.groupBy("period").agg(
        expr("sum(records) AS records"),
        expr("hll_sketch_estimate(hll_union_agg(tracks)) AS approx_tracks"),
        expr("hll_sketch_estimate(hll_union_agg(artists)) AS approx_artists"),
    )
