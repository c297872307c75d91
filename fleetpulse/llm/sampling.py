"""Drawing rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drawn(docs: DataFrame, share: Column) -> DataFrame:
    """About ``share`` of the rows, the same ones each time.

    A hash of ``doc_id`` and ``text`` decides, so copies of a text under
    several ids are drawn independently; without the column ``doc_id`` all
    copies of a text are in or out together.
    """
    row = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])
    return docs.filter(F.pmod(row, F.lit(1 << 20)) < share * (1 << 20))
