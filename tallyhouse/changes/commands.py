"""Command definitions and validation.

A command has a ``seq`` (its sequence number in the replay order), a product ``name``, a ``method``
and a ``param``. It affects every product with that name:

- ``available`` sets ``is_available`` to param.
- ``price_abs`` sets the price to param, and ``price_percent`` multiplies it by 1 + param.
- ``quantity_add`` and ``quantity_sub`` increase and decrease the quantity by param.
- ``remove`` permanently deletes the products.

An updated price or quantity is clamped to at least ``MIN_VALUE`` after every command, so 3 - 10 + 4
gives 5. Relative updates read the lowest-id row for the name, and nulls propagate. Each of the five
update methods increments ``update_count``. Unknown methods and names are no-ops. A quantity that
overflows 64 bits becomes null and is reported like any other lost update.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.numbers import is_finite, is_whole

# Method names as they appear in the logs.
AVAILABLE = "available"
PRICE_ABS = "price_abs"
PRICE_PERCENT = "price_percent"
QUANTITY_ADD = "quantity_add"
QUANTITY_SUB = "quantity_sub"
REMOVE = "remove"

PRICE_METHODS = (PRICE_ABS, PRICE_PERCENT)
QUANTITY_METHODS = (QUANTITY_ADD, QUANTITY_SUB)
UPDATE_METHODS = (AVAILABLE, *PRICE_METHODS, *QUANTITY_METHODS)
KNOWN_METHODS = (*UPDATE_METHODS, REMOVE)

MIN_VALUE = 1


def has_method(*methods: str) -> Column:
    """Return whether a command's method exactly matches one of ``methods``; false if it is null."""
    return expr(f"method IS NOT NULL AND method IN ({', '.join(map(repr, methods))})")


def is_invalid_update(method: Column, param: Column) -> Column:
    """Flag updates with an invalid param. It must be finite and, except for prices, an integer."""
    is_valid_param = is_finite(param) & (method.isin(*PRICE_METHODS) | is_whole(param))
    return (
        method.isNotNull()
        & method.isin(*UPDATE_METHODS)
        & ~is_valid_param.eqNullSafe(True)
    )
