"""Arrow UDF helpers for running NumPy code on text columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.arrays import slice_texts


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes non-null texts and any extra columns in small slices."""

    def apply_in_slices(texts, *extra_columns):
        columns = (texts, *extra_columns)
        results = [
            func(*(column[rows] for column in columns)) for rows in slice_texts(texts)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)
