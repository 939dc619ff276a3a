"""Totals at one grain with distinct-value lists at a coarser grain.

The check and invoice views show a sum per fine group next to comma-joined
lists of the distinct invoices, orders or checks of a coarser group that
contains it.  Rather than re-reading the ledger once per list (a correlated
subquery), the lines are aggregated once with a partial (map-side) sum and a
partial ``collect_set`` per list, and the sets are then merged over a window on
the coarser keys.  The window runs over already-aggregated rows, so the second
exchange moves only the small totals table.  A list is put together once per
coarser group and then copied to the group's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backoffice.functions.text import sorted_list_text


@dataclass(frozen=True)
class ListSpec:
    """One output list: which value to collect and which lines contribute."""

    value: str
    keep: Column | None = None  # lines whose value joins the list; None keeps all
    escape: bool = True


def totals_with_lists(lines: DataFrame, total_keys: Sequence[str], amount: str,
                      amount_name: str, list_keys: Sequence[str],
                      lists: Mapping[str, ListSpec]) -> DataFrame:
    """Sum ``amount`` per ``total_keys`` and attach one sorted list per ``lists`` entry.

    Each list holds the distinct non-NULL values of the lines that share the
    group's ``list_keys`` (a subset of ``total_keys``), sorted by code point,
    comma-joined and entity-escaped; it is NULL when no line contributes.
    """
    aggs = [F.sum(amount).alias(amount_name)]
    for name, spec in lists.items():
        value = F.col(spec.value)
        if spec.keep is not None:
            value = F.when(spec.keep, value)
        aggs.append(F.collect_set(value).alias(f"__set_{name}"))
    grouped = lines.groupBy(*total_keys).agg(*aggs)

    finer_keys = [k for k in total_keys if k not in list_keys]
    by_group = Window.partitionBy(*list_keys).orderBy(*(finer_keys or list_keys))
    whole_group = by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = [*total_keys, amount_name]
    sets = grouped.select(
        *totals, F.row_number().over(by_group).alias("__row"),
        *[F.collect_list(f"__set_{name}").over(whole_group).alias(f"__sets_{name}") for name in lists])
    merged = sets.select(
        *totals,
        *[F.when(F.col("__row") == 1, F.array_distinct(F.flatten(f"__sets_{name}"))).alias(f"__all_{name}")
          for name in lists])
    texts = merged.select(
        *totals,
        *[sorted_list_text(F.col(f"__all_{name}"), escape=spec.escape).alias(f"__text_{name}")
          for name, spec in lists.items()])
    return texts.select(
        *totals, *[F.first(f"__text_{name}").over(whole_group).alias(name) for name in lists])
