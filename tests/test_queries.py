"""Compare every exact-result query with its reference SQL or brute-force implementation."""

from functools import partial

import pytest

from tallyhouse.plans import (
    changes,
    files,
    products,
    properties,
    reruns,
    reviews,
    tracks,
)
from tests.brute_force import queries as plain
from tests.support import assert_same_rows, run_sql

EXPECTED = {
    properties.properties_cheapest: properties.CHEAPEST_SQL,
    properties.properties_parking_least_viewed: properties.PARKING_LEAST_VIEWED_SQL,
    properties.properties_sorted_export: properties.IN_PRICE_ORDER_SQL,
    properties.properties_field_stats: properties.FIELD_STATS_SQL,
    properties.properties_city_frequency: properties.CITY_FREQUENCY_SQL,
    properties.properties_load: plain.loaded_properties,
    properties.properties_load_outcomes: plain.property_file_outcomes,
    properties.properties_job: plain.property_profile,
    properties.check_property_ids: plain.repeated_property_ids,
    properties.property_duplicate_groups: plain.duplicate_groups,
    reviews.reviews_avg_rating: reviews.AVG_RATING_SQL,
    reviews.reviews_count: reviews.REVIEW_COUNT_SQL,
    reviews.reviews_high_rated: reviews.HIGH_RATED_SQL,
    reviews.city_review_summary: reviews.CITY_SUMMARY_SQL,
    reviews.city_top_rated: reviews.CITY_TOP_RATED_SQL,
    reviews.check_property_names: reviews.SHARED_NAMES_SQL,
    reviews.check_orphan_reviews: reviews.ORPHAN_REVIEWS_SQL,
    reviews.check_misspelt_reviews: partial(
        plain.misspelt,
        children="stored_reviews",
        column="property_name",
        parents="properties",
    ),
    reviews.reviews_load: plain.loaded_reviews,
    reviews.reviews_job: plain.loaded_ratings,
    tracks.tracks_dedup_keep_first: tracks.DEDUPLICATED_INCOMING_SQL,
    tracks.tracks_insert_if_absent: tracks.INSERTED_TRACKS_SQL,
    tracks.tracks_insert_outcomes: tracks.INSERT_OUTCOMES_SQL,
    tracks.tracks_lost_values: tracks.DISCARDED_VALUES_SQL,
    tracks.tracks_shortest: tracks.SHORTEST_SQL,
    tracks.tracks_recent_shortest: tracks.RECENT_SHORTEST_SQL,
    tracks.tracks_tempo_stats: tracks.TEMPO_STATS_SQL,
    tracks.tracks_genre_frequency: tracks.GENRE_FREQUENCY_SQL,
    tracks.tracks_load: plain.loaded_tracks,
    tracks.tracks_job: plain.track_profile,
    tracks.check_track_twins: plain.track_twins,
    products.products_price_by_category: products.PRICE_BY_CATEGORY_SQL,
    products.products_quantity_by_category: products.QUANTITY_BY_CATEGORY_SQL,
    products.products_avg_price: products.AVG_PRICE_SQL,
    products.products_above_avg_price: products.ABOVE_AVG_PRICE_SQL,
    products.products_top_updated: products.TOP_UPDATED_SQL,
    products.products_top_updated_above_avg: products.TOP_UPDATED_ABOVE_AVG_SQL,
    products.products_report: products.REPORT_ENTRIES_SQL,
    products.check_product_twins: products.CONFLICTING_DUPLICATES_SQL,
    products.products_load: plain.loaded_products,
    products.products_apply_log_files: plain.products_after_logs,
    products.products_apply_logs_strict: lambda data_dir: plain.run_strict_replay(
        data_dir
    )[0],
    products.check_log_rollbacks: lambda data_dir: plain.run_strict_replay(data_dir)[1],
    products.products_job: plain.product_report,
    products.products_backfill_job: plain.products_after_backlog,
    products.product_price_tiers: plain.price_tiers,
    changes.products_replay: changes.REPLAY_SQL,
    changes.products_replay_incremental: changes.WEEKLY_REPLAY_SQL,
    changes.replay_availability: changes.AVAILABILITY_SQL,
    changes.replay_prices: changes.PRICES_SQL,
    changes.replay_quantities: changes.QUANTITIES_SQL,
    changes.replay_removals: changes.REMOVALS_SQL,
    changes.replay_history: changes.HISTORY_SQL,
    changes.replay_null_operands: changes.NULL_OPERANDS_SQL,
    changes.replay_category_impact: changes.CATEGORY_IMPACT_SQL,
    changes.replay_command_outcomes: changes.COMMAND_OUTCOMES_SQL,
    changes.match_commands: changes.MATCHED_COMMANDS_SQL,
    changes.check_change_log: changes.LOG_CHECK_SQL,
    changes.check_misspelt_commands: partial(
        plain.misspelt, children="change_log", column="name", parents="products"
    ),
    files.read_property_files: partial(plain.records, source="property_files"),
    files.read_review_files: partial(plain.records, source="review_files"),
    files.read_track_text_files: partial(plain.records, source="track_text_files"),
    files.read_track_pickle_files: partial(plain.records, source="track_pickle_files"),
    files.read_product_files: partial(plain.records, source="product_files"),
    files.read_change_log_files: partial(plain.records, source="change_log_files"),
    files.repair_product_rows: plain.repaired_products,
    files.union_track_sources: plain.arriving_tracks,
    files.text_block_fields: plain.text_block_fields,
    files.pickle_key_profile: plain.pickle_key_profile,
    files.file_intake_report: plain.file_verdicts,
    files.check_resent_files: plain.resent_files,
    files.log_methods_job: plain.log_methods,
    reruns.products_job_restart: plain.products_after_one_run,
    reruns.products_job_second_run: plain.products_after_two_runs,
    reruns.tracks_job_rerun: plain.tracks_by_run,
}

# Queries that use a different code path for skewed keys or large files.
SIZE_DEPENDENT = [
    properties.properties_sorted_export,
    properties.properties_load,
    properties.property_duplicate_groups,
    reviews.reviews_high_rated,
    reviews.city_review_summary,
    reviews.check_orphan_reviews,
    reviews.check_misspelt_reviews,
    reviews.reviews_load,
    tracks.tracks_insert_outcomes,
    tracks.tracks_lost_values,
    tracks.tracks_load,
    products.check_product_twins,
    products.products_load,
    products.products_apply_logs_strict,
    changes.products_replay,
    changes.replay_history,
    changes.replay_null_operands,
    changes.replay_command_outcomes,
    changes.replay_removals,
    files.file_intake_report,
    files.text_block_fields,
    files.pickle_key_profile,
]


def check(spark, query, data_dir):
    reference = EXPECTED[query]
    actual = query(spark, data_dir)
    if "reason" in actual.columns:
        assert actual.filter("accepted != (reason IS NULL) OR reason = ''").isEmpty()
        actual = actual.drop("reason")
    expected = (
        run_sql(data_dir, reference)
        if isinstance(reference, str)
        else reference(data_dir)
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", EXPECTED)
def test_query(spark, query, on_every_dataset):
    on_every_dataset(partial(check, spark, query))


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_query_with_tight_limits(spark, query, odd_dir, tight_limits):
    check(spark, query, odd_dir)
