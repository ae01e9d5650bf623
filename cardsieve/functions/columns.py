"""Small predicates and aggregates shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterable
from functools import lru_cache, reduce, wraps
from operator import and_, or_
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str

_Built = TypeVar("_Built")


def built_once(builder: Callable[..., _Built]) -> Callable[..., _Built]:
    """Memoize an expression builder per SparkContext, since each operator requires JVM calls."""
    cached_builder = lru_cache(lambda _context, *args: builder(*args))

    @wraps(builder)
    def wrapper(*args: Hashable) -> _Built:
        return cached_builder(get_active_spark_context(), *args)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark cannot inline it in filters."""
    return F.explode(F.array(expression))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(or_, conditions)


def isin_ids(expression: str, ids: Collection[int]) -> Column:
    """Build an ``isin`` predicate for integers with one JVM call instead of one per value."""
    in_list = ", ".join(f"{number:d}" for number in sorted(ids))
    return F.expr(f"{expression} IN ({in_list})") if ids else F.lit(False)


def is_finite(number: ColumnOrName) -> Column:
    """Check that ``number`` is not null, NaN or infinite. Spark sorts NaN above all numbers."""
    return holds(F.abs(number) < float("inf"))


def first_matching_reason(*checks: tuple[str, Column]) -> Column:
    """Return the name of the first matching ``(name, condition)`` pair, or null if none match."""
    (name, condition), *remaining_checks = checks
    reason = F.when(condition, name)
    for name, condition in remaining_checks:
        reason = reason.when(condition, name)
    return reason


def sum_or_zero(number: ColumnOrName) -> Column:
    """Sum ``number``, returning zero instead of null for empty input."""
    return F.coalesce(F.sum(number), F.lit(0))


def spend_amount() -> Column:
    """Return a payment's contribution to spend: its value, or zero for a refund."""
    return F.greatest("value", F.lit(0.0))


def exceeds_card_limit() -> Column:
    """Check whether a payment exceeds the card limit on the same record."""
    return F.col("value") > F.col("card_limit")
