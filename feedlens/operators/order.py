"""Output order of small report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str], newest_first: bool = False) -> DataFrame:
    """Order a report's rows by ``keys``, ascending, or with the first key descending.

    Meant for final outputs of a few hundred rows (daily reports, trends); large tables are
    left unordered, since a global sort is a full shuffle.
    """
    first = F.col(keys[0]).desc() if newest_first else F.col(keys[0]).asc()
    return df.orderBy(first, *[F.col(k).asc() for k in keys[1:]])
