"""Python work on whole series, many of them at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelflow.spec import TS

# Series handed over together. More save no time, and these take little memory.
TOGETHER = 96


def split_series(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """The rows of one series after another, from batches that are sorted by ``keys``."""
    keys, parts = list(keys), []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys]
        starts = np.flatnonzero((values != values.shift()).any(axis=1).to_numpy())[1:]
        pieces = [batch.iloc[a:b] for a, b in zip([0, *starts], [*starts, len(batch)], strict=True)]
        for piece in pieces:
            if parts and not (parts[0][keys].iloc[0] == piece[keys].iloc[0]).all():
                yield pd.concat(parts) if len(parts) > 1 else parts[0]
                parts = []
            parts.append(piece)
    if parts:
        yield pd.concat(parts) if len(parts) > 1 else parts[0]


def apply_to_series(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[list[pd.DataFrame]], pd.DataFrame],
    schema: str,
    partitions: int | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Call ``work`` with the rows of up to ``TOGETHER`` series, each in time order, and return the rows that it makes of them.

    ``keys`` and ``alike``, which are never NULL, tell the series apart. Those handed over together are equal in ``alike``.
    """
    order = [*alike, *keys]
    spread = rows.repartition(partitions, *order) if partitions else rows.repartition(*order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        setting = None
        for series in split_series(batches, order):
            found = tuple(series[name].iloc[0] for name in alike)
            if waiting and (len(waiting) == TOGETHER or found != setting):
                yield work(waiting)
                waiting = []
            waiting.append(series)
            setting = found
        if waiting:
            yield work(waiting)

    return spread.sortWithinPartitions(*order, TS).mapInPandas(run, schema)
