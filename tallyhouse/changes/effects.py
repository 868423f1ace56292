"""Composable effects of one or more consecutive commands on the products with a given name.

Because values are clamped to a floor, commands do not commute and cannot simply be summed. However,
every price command is a function ``p -> max(floor, p * factor)`` and every quantity command a
function ``q -> max(floor, q + delta)``, and both forms are closed under composition. Any run of
consecutive commands can therefore be merged into a single effect without reading the product.

An effect is a struct with these fields:

- ``seq``: the sequence number of its first command, used as the sort key.
- ``updates``: the number of updates it represents.
- ``removes``: whether it deletes the products.
- ``is_available``: the flag it sets, or null.
- ``price_floor``, ``price_factor``: null if the price is unaffected. A floor without a factor
  overwrites the price, even a null one.
- ``quantity_floor``, ``quantity_delta``, ``quantity_peak``: null if the quantity is unaffected.
  The peak is the maximum cumulative increase. A quantity that overflows 64 bits at the peak becomes
  null; decreases are clamped to the floor. A single command stores its param as a double, and all
  arithmetic uses wide, exact decimals.

A run is an array of effects in ``seq`` order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    expr,
    greatest,
    lit,
    nanvl,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.changes.commands import (
    AVAILABLE,
    MIN_VALUE,
    PRICE_ABS,
    PRICE_PERCENT,
    QUANTITY_ADD,
    QUANTITY_SUB,
    REMOVE,
)

MAX_QUANTITY = 2**63 - 1
_WIDE_DECIMAL = "decimal(38, 0)"
# A delta of this magnitude overflows or floors every quantity, so larger ones can be clamped to it.
_OVERFLOW_BOUND = 2**70


def command_to_effect() -> Column:
    """Build the effect struct for a valid command with a known method."""
    is_quantity_update = f"method IN ('{QUANTITY_ADD}', '{QUANTITY_SUB}')"
    signed_param = f"if(method = '{QUANTITY_SUB}', -param, param)"
    delta = f"if({is_quantity_update}, greatest(least({signed_param}, {_OVERFLOW_BOUND}D), -{_OVERFLOW_BOUND}D), NULL)"
    return expr(f"""struct(
        seq,
        bigint(method != '{REMOVE}') AS updates,
        method = '{REMOVE}' AS removes,
        CASE method WHEN '{AVAILABLE}' THEN try_cast(param AS bigint) END AS is_available,
        CASE method WHEN '{PRICE_ABS}' THEN greatest({MIN_VALUE}, param)
                    WHEN '{PRICE_PERCENT}' THEN {MIN_VALUE} END AS price_floor,
        CASE method WHEN '{PRICE_PERCENT}' THEN 1 + param END AS price_factor,
        if({is_quantity_update}, {MIN_VALUE}L, NULL) AS quantity_floor,
        {delta} AS quantity_delta,
        {delta} AS quantity_peak)""")


def price_after(price: Column, effect: Column) -> Column:
    """Return the result of applying ``effect`` to ``price``."""
    return (
        when(effect.price_floor.isNull(), price)
        .when(effect.price_factor.isNull(), effect.price_floor)
        .when(
            price.isNotNull(),
            greatest(effect.price_floor, _safe_multiply(price, effect.price_factor)),
        )
    )


def quantity_after(quantity: Column, effect: Column) -> Column:
    """Return the result of applying ``effect`` to ``quantity``."""
    new_quantity = greatest(
        effect.quantity_floor, quantity + _to_wide_decimal(effect.quantity_delta)
    )
    in_range = quantity + _to_wide_decimal(effect.quantity_peak) <= MAX_QUANTITY
    return when(effect.quantity_floor.isNull(), quantity).when(
        in_range, new_quantity.try_cast("bigint")
    )


def count_updates(effects: Column) -> Column:
    """Return the total number of updates in a run of effects."""
    return aggregate(effects.updates, lit(0).cast("bigint"), lambda acc, x: acc + x)


def get_last_availability(effects: Column) -> Column:
    """Return the last availability set by a run of effects, or null if none is set."""
    return try_element_at(array_compact(effects.is_available), lit(-1))


def merge_effects(effects: Column) -> Column:
    """Merge a run of effects into a single equivalent effect.

    Percentage factors are multiplied together before being applied to a price, so floating-point
    rounding can differ from applying the effects sequentially.
    """
    price = aggregate(
        F.filter(effects, lambda effect: effect.price_floor.isNotNull()),
        expr("struct(double(NULL) AS floor, 1D AS factor)"),
        _compose_price_effect,
    )
    quantity = aggregate(
        F.filter(effects, lambda effect: effect.quantity_floor.isNotNull()),
        expr("struct(NULL, 0, NULL)").cast(
            f"struct<floor {_WIDE_DECIMAL}, delta {_WIDE_DECIMAL}, peak {_WIDE_DECIMAL}>"
        ),
        _compose_quantity_effect,
    )

    def build_effect(price: Column, quantity: Column) -> Column:
        return struct(
            effects[0].seq.alias("seq"),
            count_updates(effects).alias("updates"),
            array_contains(effects.removes, True).alias("removes"),
            get_last_availability(effects).alias("is_available"),
            price.floor.alias("price_floor"),
            when(price.floor.isNotNull(), price.factor).alias("price_factor"),
            quantity.floor.alias("quantity_floor"),
            when(quantity.floor.isNotNull(), quantity.delta).alias("quantity_delta"),
            quantity.peak.alias("quantity_peak"),
        )

    # Bind both aggregates as lambda arguments so each is evaluated once, however often it is used.
    return zip_with(array(price), array(quantity), build_effect)[0]


def _compose_price_effect(acc: Column, effect: Column) -> Column:
    # Only the first command can read a negative price. After that, a negative factor acts as 0.
    factor = effect.price_factor
    factor = when(acc.floor.isNotNull() & (factor < 0), 0.0).otherwise(factor)
    return struct(
        greatest(effect.price_floor, _safe_multiply(acc.floor, factor)).alias("floor"),
        _safe_multiply(acc.factor, factor).alias("factor"),
    )


def _compose_quantity_effect(acc: Column, effect: Column) -> Column:
    delta = _to_wide_decimal(effect.quantity_delta)
    peak = _to_wide_decimal(effect.quantity_peak)
    # If even the accumulated floor would overflow, every quantity overflows.
    overflow_peak = when(acc.floor + peak > MAX_QUANTITY, expr(f"{_OVERFLOW_BOUND}BD"))
    return struct(
        greatest(effect.quantity_floor, acc.floor + delta).alias("floor"),
        (acc.delta + delta).alias("delta"),
        greatest(acc.peak, acc.delta + peak, overflow_peak).alias("peak"),
    )


def _to_wide_decimal(value: Column) -> Column:
    """Convert an integral value to a decimal. A direct cast would keep only 17 digits of a double."""
    low = value % 2**32
    high = ((value - low) / 2**32).cast("decimal(26, 0)")
    return (high * 2**32 + low.cast("bigint")).cast(_WIDE_DECIMAL)


def _safe_multiply(a: Column, b: Column) -> Column:
    """Multiply two columns, returning 0 instead of NaN for 0 times a value that overflowed to infinity."""
    return nanvl(a * b, lit(0.0))
