"""Dealing tables out by key, in parts that a task can hold.

Grouping by a key that few rows share, such as an order's, gains nothing from
adding up before the shuffle: each task then holds a hash table of nearly all
its rows.  Dealt out first, by a number of parts that grows with the tables,
the rows of a task stay as few however large the tables are.

Only for keys that no large share of the rows has in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaarflow.plans.identity import input_bytes

#: Bytes of stored input for each part.
PART_BYTES = 4 << 20


def num_parts(*tables: DataFrame) -> int:
    """Into how many parts to deal ``tables``: as their size asks for, and enough for all cores."""
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, sum(input_bytes(table) for table in tables) // PART_BYTES)
