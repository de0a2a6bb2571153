"""Split Arrow batches into blocks of bounded size for vectorized processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from segmentry.llm.common.arrays import counts_to_bounds, run_bounds

# Vectorized processing uses about 20 times as much memory as its input text.
BLOCK_BYTES = 2 * 2**20


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of ``texts``, each covering at most ``block_bytes`` plus the size of its last text."""
    offsets = counts_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    block_bounds = run_bounds(offsets[:-1] // block_bytes).tolist()
    yield from map(slice, block_bounds[:-1], block_bounds[1:])
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive tasks, and an executor may keep several idle."""
    pa.default_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[..., Mapping[str, object]], fields_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps each text to a struct with the schema ``fields_ddl``.

    ``compute`` receives a block of texts and the matching rows of any extra columns, and returns one array per field.
    """
    schema = StructType.fromDDL(fields_ddl)
    arrow_type = to_arrow_type(schema)

    def process_block(columns: Iterable[pa.Array]) -> pa.Array:
        arrays = compute(*columns)
        return pa.StructArray.from_arrays(
            [arrays[name] for name in schema.names], schema.names
        ).cast(arrow_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            process_block(column[rows] for column in columns)
            for rows in iter_text_blocks(columns[0])
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Mark as nondeterministic so the optimizer does not copy the call into each filter and projection reading a field.
    return F.arrow_udf(process_batch, schema).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
