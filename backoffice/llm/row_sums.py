"""Sums per document from parts that several tasks computed for the same batch of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 4000
_ARROW = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


def sum_parts(parts: DataFrame, own: dict[str, str], sums: dict[str, str]) -> DataFrame:
    """One row per document with its ``own`` columns and the ``sums`` over all parts of its batch.

    A part has ``batch``, the ``rows`` it is about (each once, below ``BATCH_ROWS``),
    and an array per column of ``sums``.  One part of each batch is about all rows and
    also has the arrays of the ``own`` columns, which are null elsewhere.
    """
    types = own | sums

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total, kept = None, {}, []

        def documents() -> pa.RecordBatch:
            n = len(kept[0])
            return pa.RecordBatch.from_arrays([*kept, *(pa.array(total[c][:n], _ARROW[t]) for c, t in sums.items())], list(types))

        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i, part in enumerate(columns["batch"].to_pylist()):
                if part != number:
                    if number is not None:
                        yield documents()
                    number, total = part, {c: np.zeros(BATCH_ROWS, np.int64 if t == "long" else np.float64) for c, t in sums.items()}
                rows = columns["rows"][i].values.to_numpy()
                for c in sums:
                    total[c][rows] += columns[c][i].values.to_numpy()
                if all(columns[c][i].is_valid for c in own):
                    kept = [columns[c][i].values for c in own]
        if number is not None:
            yield documents()

    return (parts.select("batch", "rows", *types).repartition("batch").sortWithinPartitions("batch")
            .mapInArrow(summed, ", ".join(f"{c} {t}" for c, t in types.items())))
