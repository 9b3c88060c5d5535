"""Surrogate keys and labels for numeric ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, md5, when

from epipanel.functions.numbers import as_column


def surrogate_key(*columns: Column | str) -> Column:
    """Build a deterministic key without a lookup: the hex MD5 of the columns cast to strings.

    The null marker and separator are bytes that never occur in UTF-8, so they cannot collide
    with column values.
    """
    encoded = [
        coalesce(as_column(c).cast("string").cast("binary"), lit(b"\xff"))
        for c in columns
    ]
    return md5(reduce(lambda left, right: concat(left, lit(b"\xfe"), right), encoded))


@dataclass(frozen=True)
class RangeLabels:
    """Labels for numeric ranges, keyed by inclusive lower bound, with ``lowest`` below them all."""

    lowest: str
    from_bound: Mapping[int, str]
    unknown: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels that :meth:`label` can return."""
        unknown = () if self.unknown is None else (self.unknown,)
        return (self.lowest, *self.from_bound.values(), *unknown)

    def label(self, value: Column | str, per: Column | int = 1) -> Column:
        """Return the label for ``value / per``, avoiding division to keep boundary checks exact."""
        value = as_column(value)
        label = when(value.isNull(), self.unknown)
        for bound in sorted(self.from_bound, reverse=True):
            label = label.when(value >= per * bound, self.from_bound[bound])
        return label.otherwise(self.lowest)
