"""Queries on the decoded change feed and its effect on the product table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.audit import (
    compute_category_impact,
    get_command_outcomes,
    find_hot_names,
    match_commands_to_products,
)
from tallyhouse.changes.commands import (
    AVAILABLE,
    KNOWN_METHODS,
    PRICE_METHODS,
    QUANTITY_METHODS,
)
from tallyhouse.changes.feed import ValidatedFeed, validate_logs
from tallyhouse.changes.history import build_update_history
from tallyhouse.changes.replay import (
    apply_net_effects,
    flatten_net_effects,
    compute_net_effects,
    replay,
    replay_and_report,
    update_availability,
)
from tallyhouse.changes.runs import PartitionedCommands
from tallyhouse.jobs.change_feed import QUARANTINED_COMMANDS, apply_feed, apply_removals
from tallyhouse.jobs.weekly import apply_feed_by_week
from tallyhouse.operators.keys import find_near_match_keys
from tallyhouse.plans.output import create_warehouse
from tallyhouse.schemas import PRODUCTS
from tallyhouse.sources.dataset import read_table
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.tables import Table


def products_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the full change feed in order and return the updated product table.

    Redelivered commands are deduplicated. Each log is atomic: one invalid update causes the entire
    log to be skipped and quarantined. The updated table, the quarantine and the list of updates
    with null operands are published in a single commit.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(PRODUCTS)
    apply_feed(table, _read_change_log(spark, data_dir))
    return table.read()


def products_replay_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed incrementally in weekly batches and return the product table.

    Each log is assigned to the UTC week in which it was last received. Each week is one commit, so
    restarts are idempotent. Late-arriving logs do not rewrite earlier weeks, whereas
    ``products_replay`` applies them in sequence order.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(PRODUCTS)
    apply_feed_by_week(table, _read_change_log(spark, data_dir))
    return table.read()


def replay_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay only the availability commands and return the updated flags.

    The latest command per name sets the flag, and every command increments ``update_count``.
    """
    commands = ValidatedFeed(
        _read_change_log(spark, data_dir), [AVAILABLE], to_fold=False
    ).accepted()
    updated = update_availability(_read_products(spark, data_dir), commands)
    return updated.select("id", "name", "is_available", "update_count")


def replay_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay only the price commands and return the updated prices.

    Changes apply in order, starting from the price of each name's lowest-id row. Each result is
    clamped to a minimum of 1.
    """
    commands = _read_commands(spark, data_dir, PRICE_METHODS)
    updated = replay(_read_products(spark, data_dir), commands)
    return updated.select("id", "name", "price", "update_count")


def replay_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay only the quantity commands and return the updated stock levels.

    Quantity is clamped to a minimum of 1 after every change, so deltas cannot simply be summed.
    """
    commands = _read_commands(spark, data_dir, QUANTITY_METHODS)
    updated = replay(_read_products(spark, data_dir), commands)
    return updated.select("id", "name", "quantity", "update_count")


def replay_removals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's remove commands and return the deleted products.

    The table is published without them. ``removed_seq`` is the first command that removes a row.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(PRODUCTS)
    deleted = apply_removals(table, _read_change_log(spark, data_dir))
    return deleted.select("id", "name", "category", "removed_seq")


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price, quantity and availability after every update.

    Each row holds the state of the name's lowest-id product, valid from ``seq`` until ``next_seq``,
    which allows point-in-time lookups. A null ``next_seq`` marks the current state.
    """
    return build_update_history(
        _read_products(spark, data_dir), _read_commands(spark, data_dir)
    )


def replay_null_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that are lost in a replay because the target price or quantity is null.

    Updates that overflow a 64-bit quantity are also included, with the field ``quantity_overflow``.
    """
    lost_updates = replay_and_report(
        _read_products(spark, data_dir), _read_commands(spark, data_dir)
    ).lost
    return lost_updates.select("seq", "log_no", "name", "method", "field")


def replay_category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product counts, updates and stock value per category before and after a replay.

    This is a dry run that does not modify the table. Stock value is price times quantity.
    """
    return compute_category_impact(
        _read_products(spark, data_dir), _read_commands(spark, data_dir)
    )


def replay_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay outcome and affected row count for each command.

    Outcomes, in order of precedence, are ``rejected_log``, ``unknown_name``, ``already_removed``,
    ``deleted``, ``updated`` and ``unknown_method``.
    """
    return get_command_outcomes(
        _read_products(spark, data_dir), _read_change_log(spark, data_dir)
    )


def match_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join commands to products by name, returning the row each would read and its match count.

    Commands are not validated or applied, so the result shows the stored values.
    """
    return match_commands_to_products(
        _read_products(spark, data_dir), _read_change_log(spark, data_dir)
    )


def check_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each log in the feed and quarantine the commands of rejected logs.

    Returns one row per log with counts of commands, redelivered rows, invalid updates and unknown
    methods. A log is ``accepted`` unless it contains an invalid update.
    """
    feed = _read_change_log(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir, output_dir)
    warehouse.publish(
        QUARANTINED_COMMANDS, ValidatedFeed(feed, to_fold=False).quarantine()
    )
    return validate_logs(feed)


def compact_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the feed to one net change per name and publish it.

    The result is much smaller than the feed and independent of the table, so it can be sent to any
    replica. ``products_replay_compacted`` applies it. The auxiliary ``effects`` part holds details
    omitted from the flattened output, such as whether a price change is absolute, which matters
    when the stored price is null.
    """
    return _publish_compacted(spark, data_dir, output_dir).read()


def products_replay_compacted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the compacted feed and return the product table with its net effects applied."""
    effects = _publish_compacted(spark, data_dir, output_dir).read("effects")
    return apply_net_effects(_read_products(spark, data_dir), effects)


def check_misspelt_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the feed that a replay skips only because of a spelling mismatch.

    ``occurrences`` is the number of feed rows, and ``suggestion`` is the intended product name.
    """
    return find_near_match_keys(
        _read_change_log(spark, data_dir),
        "name",
        _read_products(spark, data_dir),
        "name",
    )


def approx_hot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that account for roughly 0.2% or more of the feed.

    A single cheap scan identifies the hot keys that would skew a replay. Counts are approximate.
    """
    return find_hot_names(_read_change_log(spark, data_dir))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_products")


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def _read_commands(
    spark: SparkSession, data_dir: str, methods: Collection[str] = KNOWN_METHODS
) -> PartitionedCommands:
    return ValidatedFeed(_read_change_log(spark, data_dir), methods).divided()


def _publish_compacted(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Table:
    effects = stage(compute_net_effects(_read_commands(spark, data_dir)))
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return warehouse.publish_parts(
        "compacted_log", flatten_net_effects(effects), effects=effects
    )


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_COMMANDS_CTE = """
WITH RECURSIVE feed AS (
    SELECT DISTINCT *, method IN ('price_abs', 'price_percent') AS on_price,
           method IN ('quantity_add', 'quantity_sub') AS on_quantity,
           coalesce(on_price OR on_quantity OR method = 'available', false) AS is_update,
           is_update AND NOT coalesce(isfinite(param) AND (on_price OR param = floor(param)), false)
               AS invalid,
           date_trunc('week', timezone('UTC', max(received_at) OVER (PARTITION BY log_no))) AS week
    FROM change_log
), commands AS (
    SELECT * FROM feed WHERE log_no NOT IN (SELECT log_no FROM feed WHERE invalid)
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS matching_rows
    FROM stored_products QUALIFY id = min(id) OVER (PARTITION BY name)
), removals AS (
    SELECT name, min(seq) AS removed_seq FROM commands WHERE method = 'remove' GROUP BY name
)"""

_REPLAY_CTE_TEMPLATE = """
runs AS (
    SELECT name, count(*) FILTER (is_update) AS updates, bool_or(method = 'remove') AS removed,
           last(param ORDER BY {order}) FILTER (method = 'available') AS flag,
           list([(method = 'price_abs')::DOUBLE, param] ORDER BY {order}) FILTER (on_price) AS ps,
           list(if(method = 'quantity_add', param, -param) ORDER BY {order})
               FILTER (on_quantity) AS qs
    FROM commands WHERE {wanted} GROUP BY name
), ends AS (
    SELECT runs.*,
           list_reduce(ps, lambda p, c: [0, CASE
               WHEN c[1] = 1 THEN greatest(1, c[2])
               WHEN p[2] IS NOT NULL THEN greatest(1, p[2] * (1 + c[2])) END], [0, price])[2] AS p,
           list_reduce(qs::BIGINT[], lambda q, d: if(q IS NULL, NULL, greatest(1, q + d)), quantity)
               AS q
    FROM runs JOIN firsts USING (name)
), replayed AS (
    SELECT s.* REPLACE (
        if(ps IS NULL, price, p) AS price, if(qs IS NULL, quantity, q) AS quantity,
        coalesce(flag::BIGINT, is_available) AS is_available,
        update_count + coalesce(updates, 0) AS update_count)
    FROM stored_products s LEFT JOIN ends USING (name) WHERE removed IS NOT TRUE
)"""

_FULL_REPLAY_CTE = (
    f"{_COMMANDS_CTE}, {_REPLAY_CTE_TEMPLATE.format(order='seq', wanted='true')}"
)

REPLAY_SQL = f"{_FULL_REPLAY_CTE} SELECT * FROM replayed"

WEEKLY_REPLAY_SQL = f"""{_COMMANDS_CTE}, {_REPLAY_CTE_TEMPLATE.format(order="week, seq", wanted="true")}
SELECT * FROM replayed"""

AVAILABILITY_SQL = f"""{_COMMANDS_CTE}, {_REPLAY_CTE_TEMPLATE.format(order="seq", wanted="method = 'available'")}
SELECT id, name, is_available, update_count FROM replayed"""

PRICES_SQL = f"""{_COMMANDS_CTE}, {_REPLAY_CTE_TEMPLATE.format(order="seq", wanted="on_price")}
SELECT id, name, price, update_count FROM replayed"""

QUANTITIES_SQL = f"""{_COMMANDS_CTE}, {_REPLAY_CTE_TEMPLATE.format(order="seq", wanted="on_quantity")}
SELECT id, name, quantity, update_count FROM replayed"""

REMOVALS_SQL = f"""{_COMMANDS_CTE}
SELECT id, name, category, removed_seq FROM stored_products JOIN removals USING (name)"""

HISTORY_SQL = f"""{_COMMANDS_CTE}, steps AS MATERIALIZED (
    SELECT c.*, row_number() OVER by_seq AS step, lead(seq) OVER by_seq AS next_seq
    FROM commands c LEFT JOIN removals USING (name)
    WHERE (is_update OR method = 'remove') AND seq <= coalesce(removed_seq, seq)
    WINDOW by_seq AS (PARTITION BY name ORDER BY seq)
), states AS (
    SELECT 0::BIGINT AS step, NULL::BIGINT AS seq, name, price, quantity, is_available,
           update_count, NULL::BIGINT AS next_seq
    FROM firsts
    UNION ALL
    SELECT c.step, c.seq, c.name,
           CASE WHEN method = 'price_abs' THEN greatest(1, param)
                WHEN on_price AND price IS NOT NULL THEN greatest(1, price * (1 + param))
                ELSE price END,
           CASE WHEN on_quantity AND quantity IS NOT NULL
                THEN greatest(1, quantity + if(method = 'quantity_add', param, -param)::BIGINT)
                ELSE quantity END,
           if(method = 'available', param::BIGINT, is_available), update_count + 1, c.next_seq
    FROM states s JOIN steps c ON c.name = s.name AND c.step = s.step + 1 WHERE is_update
)
SELECT * EXCLUDE (step) FROM states WHERE step > 0"""

NULL_OPERANDS_SQL = f"""{_COMMANDS_CTE}
SELECT seq, log_no, name, method, if(on_price, 'price', 'quantity') AS field
FROM commands c JOIN firsts USING (name) LEFT JOIN removals USING (name)
WHERE seq <= coalesce(removed_seq, seq) AND (
    on_quantity AND quantity IS NULL OR method = 'price_percent' AND price IS NULL AND NOT EXISTS (
        SELECT 1 FROM commands a
        WHERE a.name = c.name AND a.method = 'price_abs' AND a.seq < c.seq))"""

CATEGORY_IMPACT_SQL = f"""{_FULL_REPLAY_CTE}
SELECT b.category, count(*) AS products_before, count(a.id) AS products_after,
       count(*) FILTER (a.update_count > b.update_count) AS products_changed,
       coalesce(sum(a.update_count - b.update_count), 0)::BIGINT AS updates,
       coalesce(sum(b.price * b.quantity), 0) AS value_before,
       coalesce(sum(a.price * a.quantity), 0) AS value_after
FROM stored_products b LEFT JOIN replayed a ON a.id = b.id GROUP BY b.category"""

COMMAND_OUTCOMES_SQL = f"""{_COMMANDS_CTE}
SELECT seq,
       CASE WHEN bool_or(invalid) OVER (PARTITION BY log_no) THEN 'rejected_log'
            WHEN id IS NULL THEN 'unknown_name' WHEN removed_seq < seq THEN 'already_removed'
            WHEN method = 'remove' THEN 'deleted' WHEN is_update THEN 'updated'
            ELSE 'unknown_method' END AS outcome,
       if(outcome IN ('deleted', 'updated'), matching_rows, 0) AS rows_affected
FROM feed LEFT JOIN firsts USING (name) LEFT JOIN removals USING (name)"""

MATCHED_COMMANDS_SQL = f"""{_COMMANDS_CTE}
SELECT seq, name, method, id AS product_id, price, quantity, matching_rows
FROM feed JOIN firsts USING (name)"""

LOG_CHECK_SQL = f"""{_COMMANDS_CTE}
SELECT log_no, count(*) AS commands,
       (SELECT count(*) FROM change_log c WHERE c.log_no = f.log_no) - count(*) AS repeated_rows,
       count(*) FILTER (invalid) AS invalid_updates, min(seq) FILTER (invalid) AS first_invalid_seq,
       count(*) FILTER (NOT is_update AND method IS DISTINCT FROM 'remove') AS unknown_methods,
       NOT bool_or(invalid) AS accepted
FROM feed f GROUP BY log_no"""
