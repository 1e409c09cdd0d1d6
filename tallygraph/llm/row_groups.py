"""Whole groups of rows inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables that never cut a group, from batches sorted by ``keys``, which are never null.

    Rows of the last group wait for the next batch, so a task holds one batch
    and one group at a time.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = pc.equal(table[keys[0]], table[keys[0]][-1])
        for key in keys[1:]:
            last = pc.and_(last, pc.equal(table[key], table[key][-1]))
        begin = pc.index(last, True).as_py()
        goes_on = waiting and all(waiting[-1][key][-1] == table[key][0] for key in keys)
        if begin == 0 and (goes_on or not waiting):
            waiting.append(table)
            continue
        yield pa.concat_tables([*waiting, table.slice(0, begin)]).combine_chunks()
        waiting = [table.slice(begin)]
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()
