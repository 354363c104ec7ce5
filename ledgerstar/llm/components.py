"""Connected components of links: across the cluster, and among rows at hand."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from ledgerstar.llm.tables import saved
from ledgerstar.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node that ``links`` (a, b) names."""
    return components.connected_components(links, lambda df: saved(df, "links"))


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs that connect what ``linked`` connects, at most ``n - 1`` of them.

    ``linked(i, rest)`` tells which of ``rest`` are linked with i.  A row is only
    compared with rows not yet reached, so a group of near copies takes few
    comparisons.
    """
    pairs, rest = [], np.arange(n)
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting.append(int(rest[0]))
            rest = rest[1:]
            continue
        i = waiting.pop()
        found = linked(i, rest)
        pairs += [(i, int(j)) for j in rest[found]]
        waiting += rest[found].tolist()
        rest = rest[~found]
    return np.array(pairs, np.int64).reshape(-1, 2)
