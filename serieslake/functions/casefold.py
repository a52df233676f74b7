"""Full Unicode case folding of text columns.

Spark's ``lower`` maps characters one to one; full folding also expands
characters such as 'ß' to 'ss'.  The pandas UDF applies Python's
``str.casefold`` to Arrow batches; it is used on short labels only.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with its UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf("string")
def _casefold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v.casefold() if isinstance(v, str) else v)


def casefold(c: str | Column) -> Column:
    return _casefold(F.col(c) if isinstance(c, str) else c)
