"""Keep costly derived columns from being recomputed by later filters.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column by its defining expression. For a decoder
whose columns share a parse, that copies the whole parse into the filter
once per reference. Passing the columns through a one-element ``inline``
generator keeps them as computed values: filters on them stay above it,
while filters on the input columns are still pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows; ``columns`` are computed once, before any later filter.

    Other columns pass through untouched, so unused ones are still pruned
    from the scan.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    fenced = F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in columns])))
    return df.select(*rest, fenced)
