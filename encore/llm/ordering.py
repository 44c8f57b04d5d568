"""Split a table into consecutive ranges of an id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

RANGE_BYTES = 64 << 20


def id_ranges(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[int, Column]:
    """Number of ranges, and the range number of ``doc_id`` as a column.

    Ranges ascend with the id and hold about ``range_bytes`` of ``text`` each; rows
    without an id are in range 0.  Equal ids share a range.  Unlike sampled range
    partitioning, the borders are fixed values, so lost tasks repeat exactly.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // range_bytes + 1
    shares = [i / n for i in range(1, n)]
    borders = np.unique(np.array(docs.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] or [], np.int64)
                        if shares else np.array([], np.int64))

    @arrow_udf("int")
    def range_no(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(borders, ids.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, found), pa.int32())

    return len(borders) + 1, range_no(F.col("doc_id").cast("long"))
