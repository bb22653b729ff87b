"""Keep the latest row per key.

The latest row is chosen with ``max`` over a struct whose leading fields are
the ordering columns.  Unlike a ``row_number`` window, this is an ordinary
aggregate: each map task first reduces its rows to one per key (partial
aggregation), so a key that carries a large share of all rows is collapsed
before the shuffle instead of landing whole in one task.  Ties on the ordering
columns fall to the remaining fields, so the choice is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "__latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   null_keys_distinct: bool = False) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order_by`` tuple.

    With ``null_keys_distinct`` a row with a NULL key part matches no other
    row and is kept as it is, the way a UNIQUE constraint treats NULLs.
    """
    keys = list(keys)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias(_WINNER)
    if null_keys_distinct:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        keyed = df.where(~any_null)
        loose = df.where(any_null)
    else:
        keyed, loose = df, None
    picked = keyed.groupBy(*keys).agg(winner).select(
        *[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in cols]
    )
    return picked if loose is None else picked.unionByName(loose)
