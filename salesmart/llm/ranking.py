"""Prefix sums along a linked list that is spread over the cluster.

Elements know only their successor. Each round flips a coin per element; an
element that shows heads takes over a successor that shows tails, with its
weights and its link. A quarter of the list goes per round, so all rounds
together read about four times the list. When few elements are left, one task
walks them; then the rounds are undone in reverse, each element taken over
adding its offset to the sum of the element that took it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize

#: The list is walked by one task once it is no longer than this.
SHORT = 5_000


def sums_before(elements: DataFrame, weights: list[str], short: int = SHORT) -> DataFrame:
    """``id`` and, for every column in ``weights`` (longs), the sum over all
    elements before it in the list.

    ``elements`` has the columns ``id`` (a unique string), ``next`` (the
    successor's id, NULL at the end) and the weights. All elements must form
    one list. An empty table gives an empty result.
    """
    rest = materialize(elements.select("id", "next", *weights))
    rounds, zero = [], F.lit(0)
    while rest.count() > short:
        heads = F.xxhash64(F.lit(len(rounds)), "id") % 2 == 0
        followers = rest.filter(~heads).select(*[F.col(c).alias(f"f_{c}") for c in rest.columns])
        met = materialize(rest.filter(heads).join(followers, F.col("next") == F.col("f_id"), "full"))
        taken = F.col("id").isNotNull() & F.col("f_id").isNotNull()
        rounds.append(met.filter(taken).select(F.col("f_id").alias("id"), F.col("id").alias("leader"), *weights))
        rest = met.select(
            F.coalesce("id", "f_id").alias("id"),
            F.when(F.col("f_id").isNull(), F.col("next")).otherwise(F.col("f_next")).alias("next"),
            *[(F.coalesce(w, zero) + F.coalesce(f"f_{w}", zero)).alias(w) for w in weights],
        )
    known = materialize(rest.coalesce(1).mapInPandas(_walk, rest.drop("next").schema))
    for taken in reversed(rounds):
        leaders = known.select(F.col("id").alias("leader"), *[F.col(w).alias(f"l_{w}") for w in weights])
        found = taken.join(leaders, "leader").select("id", *[(F.col(w) + F.col(f"l_{w}")).alias(w) for w in weights])
        known = known.unionByName(materialize(found))
    return known


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums before each element of one short list."""
    for rows in [pd.concat(found) for found in [list(batches)] if found]:
        rows = rows.set_index("id")
        following = rows.pop("next").to_dict()
        order = list(following.keys() - set(following.values()))
        while (after := following[order[-1]]) is not None:
            order.append(after)
        yield rows.loc[order].cumsum().shift(fill_value=0).reset_index()
