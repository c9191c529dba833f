"""Arithmetic on monetary amounts, treating nulls as 0.

`money` is the data type used for the calculation. Every input and intermediate result is cast to it
because Spark divides in double precision regardless of the operand types. With `FloatType`, results
are bit-for-bit identical to those of a system that uses single precision throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when
from pyspark.sql.types import DataType, DoubleType

from tidemark.functions.nulls import zero_if_null

DOUBLE = DoubleType()


def prorated_discount(
    price: Column | str,
    total: Column | str,
    discount: Column | str,
    money: DataType = DOUBLE,
) -> Column:
    """Allocate an order's discount to an order line in proportion to its price.

    Returns 0 if the discount is not positive, and null if it is positive but the total is 0 or null.
    No rounding is applied.
    """
    price, total, discount = (
        _to_money(value, money) for value in (price, total, discount)
    )
    price_ratio = try_divide(price, total).cast(money)
    return when(discount > 0, price_ratio * discount).otherwise(0).cast(money)


def included_vat(
    price: Column | str, rate: Column | str, money: DataType = DOUBLE
) -> Column:
    """Return the VAT included in a gross price at `rate` percent, or 0 if the rate is not positive."""
    price = _to_money(price, money)
    rate = _to_money(rate, money)
    one_percent_of_net = try_divide(price, (rate + 100).cast(money)).cast(money)
    return when(rate > 0, one_percent_of_net * rate).otherwise(0).cast(money)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents so that sums are exact, rounding half away from zero.

    Doubles are rounded by their decimal string representation, so 1.005 becomes 101 cents.
    """
    return (zero_if_null(amount).cast("decimal(20, 2)") * 100).cast("bigint")


def _to_money(value: Column | str, money: DataType) -> Column:
    return zero_if_null(value).cast(money)
