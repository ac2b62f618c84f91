"""Utilities for rebatching a task's Arrow record batches by size or by key."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sharetrail.llm.arrays import lengths_to_offsets, find_run_offsets
from sharetrail.operators.batches import Batches

_ROW_OVERHEAD_BYTES = 32


def slice_by_bytes(values: pa.Array, target_bytes: int) -> list[slice]:
    """Split a string or binary column into slices of about ``target_bytes``. An oversized value ends its slice."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_bytes).tolist()
        )
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], target_bytes)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by the integer ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Yield one batch per distinct key. The input must be sorted by the integer ``key``."""
    for batch in rebatch_by_key(batches, key):
        yield from (
            batch[start:stop]
            for start, stop in pairwise(
                find_run_offsets(batch[key].to_numpy()).tolist()
            )
        )
