"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.config import MONEY_TYPE
from sessionflow.operators.sessionize import Measure

# A double has at most 17 digits. Below this size all of them fit into a money decimal, above it at most
# 7 stand behind the point; two kinds of decimals leave room to add up billions of either.
EXACT_BELOW = 1e9
LARGE_BELOW = 1e22
LARGE_TYPE = "decimal(38,8)"

# An amount, or a sum of amounts, in three parts that are added up each on its own.
PARTS = ("exact", "large", "rest")
PARTS_TYPE = f"struct<exact:{MONEY_TYPE},large:{LARGE_TYPE},rest:double>"


def is_finite(col: Column | str) -> Column:
    """True for a non-null amount that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def split(amount: Column) -> Column:
    """A double amount in one of three parts, the others null: ``exact`` or ``large``, its decimal by
    size, or ``rest``, where neither holds it.
    """
    size = F.abs(amount)
    exact = F.when(size < EXACT_BELOW, amount.try_cast(MONEY_TYPE))
    exact = F.when(exact.cast("double") == amount, exact)
    large = F.when((size >= EXACT_BELOW) & (size < LARGE_BELOW), amount.try_cast(LARGE_TYPE))
    return F.struct(
        exact.alias("exact"), large.alias("large"), F.when(exact.isNull() & large.isNull(), amount).alias("rest")
    )


def joined(parts: Column) -> Column:
    """The double amount of split parts."""
    exact, large, rest = (parts[part] for part in PARTS)
    decimals = F.try_add(exact.try_cast("decimal(38,17)"), large.try_cast("decimal(38,17)")).cast("double")
    exact, large = exact.cast("double"), large.cast("double")
    whole = F.coalesce(decimals, exact + large, exact, large)
    return F.coalesce(whole + rest, whole, rest)


def exact_sum(col: Column | str) -> Column:
    """Sum of double amounts, as double: exact but for amounts that no decimal can hold."""
    return total_of(split(F.col(col) if isinstance(col, str) else col))


def balance_change(before: Column, after: Column) -> Column:
    """``sign`` of the change between two balances and its magnitude, split like :func:`split`.

    Balances are subtracted as decimals, so a change has no more decimals than they have.
    """
    small = (split(balance)["exact"].cast("decimal(28,18)") for balance in (after, before))
    wide = (balance.try_cast("decimal(37,17)") for balance in (after, before))
    narrow_change = next(small) - next(small)
    wide_change = next(wide) - next(wide)
    fits = F.abs(wide_change) < EXACT_BELOW
    exact = F.coalesce(narrow_change.cast(MONEY_TYPE), F.when(fits, wide_change).cast(MONEY_TYPE))
    large = F.when(exact.isNull(), wide_change).cast(LARGE_TYPE)
    rest = F.when(exact.isNull() & large.isNull(), after - before)
    return F.struct(
        F.coalesce(F.sign(exact), F.sign(large), F.sign(rest)).alias("sign"),
        F.abs(exact).alias("exact"), F.abs(large).alias("large"), F.abs(rest).alias("rest"),
    )


def _part_sums(parts: Column) -> Column:
    return F.struct(*[F.sum(parts[part]).alias(part) for part in PARTS])


def total_of(parts: Column) -> Column:
    """Sum of split amounts, as double."""
    return joined(_part_sums(parts))


def split_total(name: str, parts: Column) -> Measure:
    """Session total of split amounts that stays split, so that later amounts can be added exactly."""
    return Measure(name, _part_sums(parts), _part_sums)


def money_total(name: str, amount: Column) -> Measure:
    """Session total of double amounts, summed like :func:`exact_sum`."""
    return joined_total(name, split(amount))


def joined_total(name: str, parts: Column) -> Measure:
    """Session total of split amounts, as double."""
    return Measure(name, _part_sums(parts), total_of)
