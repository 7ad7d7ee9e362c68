"""Array helpers for expressions with lambda functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark does not share repeated subexpressions inside lambda functions, so an
    expensive array referenced several times would be recomputed each time.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step(state, item)`` emits for each element of an array, from left to right, as ``array<kind>``.

    ``step`` returns the next state and the emitted value.  Adding to an array copies it, so values are gathered in blocks;
    time then grows in proportion to the items, not with their square.
    """
    def add(done: Column, item: Column) -> Column:
        state, value = step(done["state"], item)
        return F.struct(state.alias("state"), F.array_append(done["values"], value).alias("values"))

    def add_block(done: Column, block: Column) -> Column:
        first = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("values"))
        return let(F.aggregate(block, first, add),
                   lambda b: F.struct(b["state"].alias("state"), F.array_append(done["values"], b["values"]).alias("values")))

    def gathered(all_items: Column) -> Column:
        last = F.greatest(F.floor((F.size(all_items) - 1) / _BLOCK), F.lit(0)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_items, i * _BLOCK + 1, _BLOCK))
        first = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("values"))
        return F.flatten(F.aggregate(blocks, first, add_block)["values"])

    return let(items, gathered)
