"""Frequent sequences of categories, mined in blocks of customers.

A sequence that a share of all customers follow is followed by at least that
share in one block or another.  So every block first finds the sequences that
are frequent among its own customers; then every block counts all of these, and
the sums over the blocks are exact.  A block holds a bounded number of
customers, and no customer is in two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from category_affinity.sources.workspace import checkpointed

# Enough that a block's shares are close to those of all customers: few sequences are counted in vain.
CUSTOMERS_PER_BLOCK = 20_000
FOLLOWED = "steps array<string>, customers long"


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, list]:
    coded = pa.concat_arrays(column.chunks).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()


def followers(purchases: pa.Table, wanted: Callable[[tuple, int, int], bool]) -> Iterator[tuple[tuple, int]]:
    """Each wanted sequence with the number of customers who follow it.

    ``purchases`` has ``customer_id, day, category``.  ``wanted(steps, n, customers)``
    decides whether a sequence that n of the customers follow is kept and made longer.
    """
    customer, ids = _codes(purchases["customer_id"])
    category, names = _codes(purchases["category"])
    day = purchases["day"].to_numpy()
    buyers = np.bincount(np.unique(customer * len(names) + category) % len(names), minlength=len(names))
    kept = np.array([wanted((name,), int(n), len(ids)) for name, n in zip(names, buyers, strict=True)], bool)
    if not kept.any():
        return
    rows = kept[category]
    names, column = [name for name, k in zip(names, kept, strict=True) if k], np.cumsum(kept) - 1
    visits, visit = np.unique(np.stack([customer[rows], day[rows]], axis=1), axis=0, return_inverse=True)
    # at[v, c]: the first visit from v on, of any customer, with category c; `end` is the next customer's first visit.
    at = np.full((len(visits) + 1, len(names)), len(visits), np.int32)
    at[visit.ravel(), column[category[rows]]] = visit.ravel()
    at = np.minimum.accumulate(at[::-1], axis=0)[::-1]
    starts = np.flatnonzero(np.diff(visits[:, 0], prepend=-1))
    end = np.repeat(np.append(starts[1:], len(visits)), np.diff(np.append(starts, len(visits))))
    waiting = [((), starts, end[starts])]
    while waiting:
        steps, first, last = waiting.pop()
        reached = at[first]
        follows = reached < last[:, None]
        for c, n in enumerate(follows.sum(axis=0).tolist()):
            longer = (*steps, names[c])
            if n and wanted(longer, n, len(ids)):
                yield longer, n
                some = follows[:, c]
                waiting.append((longer, reached[some, c] + 1, last[some]))


def _table(found: Iterator[tuple[tuple, int]]) -> pa.Table:
    steps, customers = zip(*found, strict=True) if (found := list(found)) else ((), ())
    return pa.table({"steps": pa.array(map(list, steps), pa.list_(pa.string())), "customers": pa.array(customers, pa.int64())})


def frequent_sequences(purchases: DataFrame, customers: int, least: int) -> DataFrame:
    """``steps, customers`` of every sequence that at least ``least`` of all ``customers`` follow, single steps included.

    ``purchases`` has one row per ``customer_id``, ``day`` (a whole number) and ``category``.
    """
    blocks = -(-customers // CUSTOMERS_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).alias("block")
    dealt = checkpointed(purchases.select(block, "customer_id", "day", "category")).repartition(blocks, "block")

    def find(block: pa.Table) -> pa.Table:
        return _table(followers(block, lambda steps, n, here: n * customers >= least * here))

    def count(block: pa.Table, tried: pa.Table) -> pa.Table:
        sequences = set(map(tuple, tried["steps"].to_pylist()))
        return _table(followers(block, lambda steps, n, here: steps in sequences))

    tried = checkpointed(dealt.groupBy("block").applyInArrow(find, FOLLOWED).select("steps").distinct())
    all_blocks = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    everywhere = tried.select(F.explode(all_blocks).alias("block"), "steps").repartition(blocks, "block")
    counted = dealt.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(count, FOLLOWED)
    return counted.groupBy("steps").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= least)
