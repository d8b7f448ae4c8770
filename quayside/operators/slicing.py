"""Slicing the star: dimension filters and dimension attributes applied to the fact.

A dashboard filter on a dimension ("category is Hardware") restricts the
fact rows; grouping by a dimension attribute ("per country") needs that
attribute on each fact row. :func:`slice_star` does both with plain joins on
the dimension's unique key: a dimension that only filters is a ``left_semi``
join (the fact never widens and keeps no dimension columns), a dimension
that supplies grouping columns is an ``inner`` join against just its key and
those columns. Adaptive execution broadcasts a filtered dimension when its
measured size allows and otherwise keeps a sort-merge join.

Measures then take the sliced fact and the grouping columns (``by``), so
every measure works per slice without knowing the dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the key column it shares with the fact."""
    table: DataFrame
    key: str


def slice_star(fact: DataFrame, dims: Mapping[str, Dimension],
               by: Mapping[str, Sequence[str]] | None = None,
               filters: Mapping[str, Column] | None = None) -> DataFrame:
    """Fact rows kept by every dimension filter, with the ``by`` columns attached.

    ``by`` maps a dimension name to the columns it contributes; ``filters``
    maps a dimension name to a predicate over its columns. A fact row whose
    key has no dimension row is dropped when that dimension filters or
    supplies a column, as an inner join drops it. The fact's columns come
    first, in their order, then the attached ones.
    """
    by = dict(by or {})
    filters = dict(filters or {})
    unknown = (set(by) | set(filters)) - set(dims)
    if unknown:
        raise KeyError(f"unknown dimensions: {sorted(unknown)}")
    out = fact
    attached: list[str] = []
    for name, dim in dims.items():
        if name not in by and name not in filters:
            continue
        rows = dim.table
        if name in filters:
            rows = rows.where(filters[name])
        cols = list(by.get(name, ()))
        if cols:
            out = out.join(rows.select(dim.key, *cols), dim.key, "inner")
            attached += cols
        else:
            out = out.join(rows.select(dim.key), dim.key, "left_semi")
    return out.select(*fact.columns, *attached)
