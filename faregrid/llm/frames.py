"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.session import scratch_folder

#: Id lists up to this many rows (8 bytes each) are broadcast; longer ones are joined by shuffle.
MAX_BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch folder and read it back.

    This cuts the lineage at a table that every executor can reach, so work
    before it is not repeated when an executor is lost.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, count: int, column: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``ids`` (``count`` distinct rows, same column name).

    A short id list is broadcast, which leaves the texts of ``df`` where they
    are.  With ``how="left_anti"``: the rows that are not in ``ids``.
    """
    return df.join(F.broadcast(ids) if count <= MAX_BROADCAST_IDS else ids, column, how)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
