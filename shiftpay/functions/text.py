"""Text helpers for names."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftpay.functions.timesheet import trim_blanks

# Ship this module's functions with the tasks that use them, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name(name: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, case-fold and collapse inner blanks."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def normalized_name(name: Column) -> Column:
    """Name key that ignores case, accents, Unicode form and spacing.

    Spark has no Unicode normalization, so this is a vectorized pandas UDF.
    Callers apply it to distinct names only, not to every row.
    """
    return _fold_names(trim_blanks(name))
