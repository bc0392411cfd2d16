"""Folding of free-text mantra names for comparison."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _folding():
    """The folding rule as a row function and a batch function.

    Both are created inside this function so that they travel to the Python
    workers by value and the workers need nothing from this package.
    """
    import unicodedata

    def fold_one(name: str) -> str:
        return " ".join(unicodedata.normalize("NFC", name).lower().split())

    def fold_batch(names: pd.Series) -> pd.Series:
        return names.map(fold_one, na_action="ignore")

    return fold_one, fold_batch


_fold_one, _fold_batch = _folding()


def fold_text(name: str | None) -> str | None:
    """Unicode NFC, lower case, outer white space removed and inner runs collapsed to one space."""
    return None if name is None else _fold_one(name)


def folded_name(name: Column) -> Column:
    """Folded form of a name column.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    Python helper; callers apply it to distinct names after aggregation,
    never to every session row.
    """
    return pandas_udf(_fold_batch, StringType())(name)

