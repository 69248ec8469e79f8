"""Current rows: the latest publication of every count cell.

The export publishes each (station, hour, fare class, payment method) cell in a
daily batch, republishes about one in a hundred with a revised count, and
delivers some rows twice. Every report works on the *current* rows: per cell the
row with the latest ``exported_at``, ties to the larger ``export_row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.spec import CELL_KEYS, PUBLICATION_ORDER


def latest_per_key(df: DataFrame, keys=CELL_KEYS, order=PUBLICATION_ORDER) -> DataFrame:
    """Keep one row per ``keys`` (NULLs match NULLs): the greatest by ``order``.

    A ``row_number() = 1`` filter lets Spark insert a partial group limit before
    the shuffle, so a cell republished many times ships one row per task. The
    exchange hashes the whole cell key, so a hub station spreads over all tasks.
    Unused columns are pruned below the window by the optimizer.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_pub_rank", F.row_number().over(w)).filter(F.col("_pub_rank") == 1).drop("_pub_rank")


def current_rows(raw: DataFrame) -> DataFrame:
    """The current ridership rows of an export table, one per cell."""
    return latest_per_key(raw)
