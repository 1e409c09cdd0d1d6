"""Near-duplicate documents by 64-bit SimHash and a Gray-order hierarchical index.

A document's fingerprint has a bit set where over half of the hashes of its
three-word shingles have it.  Documents are linked when their fingerprints
differ in at most two bits.

All links are found, in three steps:

* Equal fingerprints become one node.
* The bits are divided into three fields.  Two fingerprints that differ in two
  bits agree in one field at least, so every fingerprint goes to three groups,
  one for the value of each field.  A group that is still large is divided by
  its other bits in the same way.  Only a bounded number of different
  fingerprints can agree in all but a few bits, so every group ends up small.
* In a group the fingerprints are sorted by their rank in Gray order, where
  neighbours share most of their bits.  Runs of eight form nodes, runs of eight
  nodes form nodes above them, and every node keeps the bits that all below it
  share and its parent doesn't.  A search adds up differences on its way down
  and leaves a whole node out as soon as there are more than two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallygraph.llm.row_groups import whole_groups
from tallygraph.operators.components import component_stars
from tallygraph.session import stage_table, table_path

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERENCES = 2
#: Groups with more fingerprints are divided further.  It must be at least ``2**14``.
GROUP_MEMBERS = 1 << 14
#: Children of an index node.
FANOUT = 8
#: Fingerprints looked up at a time, and bytes of text taken into words at a time.
SEARCH_BLOCK = 1024
TEXT_BLOCK = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, in blocks, so that a long text needs little memory."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + TEXT_BLOCK)
        end = space.start() if space else len(text)
        yield text[at:end].lower().split()
        at = end


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all shingles of a text, repeats included, in blocks; all words of a shorter text are one shingle."""
    words: list[bytes] = []
    complete = False
    for block in _word_blocks(text):
        words += block
        if len(words) >= SHINGLE_WORDS:
            complete = True
            joined = b" ".join(words)
            after = np.cumsum([len(w) + 1 for w in words])
            starts = [0, *after[:-SHINGLE_WORDS].tolist()]
            ends = (after[SHINGLE_WORDS - 1 :] - 1).tolist()
            yield np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
            words = words[1 - SHINGLE_WORDS :]
    if words and not complete:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; 0 without words."""
    n, counts = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes((text or "").encode()):
        n += len(hashes)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes)], names=["id", "code"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Places of the codes in the sequence where each differs from the one before in a single bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _index(codes: np.ndarray, group_starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the index over groups of codes in Gray order, leaves first and one root for each group last.

    A level has, for each node, its first leaf, its first child, and the bits
    that all codes below it have set or unset and its parent doesn't hold.
    """
    starts = np.flatnonzero(group_starts == np.arange(len(codes)))
    place = np.arange(len(codes)) - group_starts
    firsts, ones, zeros = np.arange(len(codes)), codes, ~codes
    levels, children, width = [], firsts, 1
    while True:
        if len(firsts) == len(starts):
            return [*levels, (firsts, children, ones, zeros)]
        width *= FANOUT
        above = np.flatnonzero(place % width == 0)
        cut = np.searchsorted(firsts, above)
        ones_above, zeros_above = np.bitwise_and.reduceat(ones, cut), np.bitwise_and.reduceat(zeros, cut)
        parent = np.repeat(np.arange(len(cut)), np.diff(cut, append=len(firsts)))
        levels.append((firsts, children, ones & ~ones_above[parent], zeros & ~zeros_above[parent]))
        firsts, children, ones, zeros = above, cut, ones_above, zeros_above


def close_codes(codes: np.ndarray, group_starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of any two codes of one group that differ in at most two bits.

    ``group_starts`` has the place of the first code of each code's group.
    """
    levels = _index(codes, group_starts)
    for begin in range(0, len(codes), SEARCH_BLOCK):
        asked = np.arange(begin, min(len(codes), begin + SEARCH_BLOCK))
        node = np.searchsorted(levels[-1][0], group_starts[asked])
        differences = np.zeros(len(asked), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            firsts, children, ones, zeros = levels[depth]
            code = codes[asked]
            differences = differences + np.bitwise_count((code & zeros[node]) | (~code & ones[node]))
            last = np.append(firsts[1:], len(codes)) - 1
            near = (differences <= MOST_DIFFERENCES) & (last[node] > asked)
            asked, node, differences = asked[near], node[near], differences[near]
            if depth:
                below = np.append(children, len(levels[depth - 1][0]))
                n = below[node + 1] - below[node]
                first = np.repeat(below[node] - np.cumsum(n) + n, n)
                asked, differences = np.repeat(asked, n), np.repeat(differences, n)
                node = first + np.arange(len(first))
        yield asked, node


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["field", "value"]):
        field, value, code = (table[c].to_numpy() for c in ("field", "value", "code"))
        order = np.lexsort((gray_rank(code.view(np.uint64)), value, field))
        field, value, code = field[order], value[order], code[order]
        first = np.ones(len(code), bool)
        first[1:] = (field[1:] != field[:-1]) | (value[1:] != value[:-1])
        starts = np.flatnonzero(first)
        for a, b in close_codes(code.view(np.uint64), starts[np.cumsum(first) - 1]):
            yield pa.RecordBatch.from_arrays([pa.array(code[a]), pa.array(code[b])], names=["a", "b"])


def divided(field: int) -> list[int]:
    """Three fields that hold ``field`` and a third of the other bits each, as signed 64-bit masks."""
    others = [k for k in range(64) if not field >> k & 1]
    parts = MOST_DIFFERENCES + 1
    masks = [field % 2**64 | sum(1 << k for k in others[len(others) * p // parts : len(others) * (p + 1) // parts]) for p in range(parts)]
    return [m - 2**64 if m >> 63 else m for m in masks]


def _field_groups(codes: DataFrame, group_members: int) -> DataFrame:
    """field, value, code: every code in groups that agree in a field, none of them large."""
    ready = None
    fields, rows = [0], codes.select(F.lit(0).cast("long").alias("field"), "code")
    while True:
        finer = {f: divided(f) for f in fields}
        choice = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for f in finer.items() for x in f])
        rows = rows.select(F.explode(choice[F.col("field")].cast("array<long>")).alias("field"), "code")
        rows = stage_table(rows.select("field", F.col("field").bitwiseAND(F.col("code")).alias("value"), "code"), "fingerprint_groups")
        overfull = stage_table(rows.groupBy("field", "value").count().where(F.col("count") > group_members).drop("count"), "overfull_groups")
        small = rows.join(overfull, ["field", "value"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if overfull.isEmpty():
            return ready
        rows = rows.join(overfull, ["field", "value"], "left_semi")
        fields = [f for part in finer.values() for f in part]


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_members: int = GROUP_MEMBERS
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id reachable over links, the document
    itself included.  Texts without words, null ones too, have the fingerprint
    zero and are linked like others.  Rows without an id take part; a component
    of such rows alone has no id.  Rows that repeat an id are treated one by
    one, and columns other than the two named are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stage_table(docs.mapInArrow(_fingerprints, f"id {docs.schema['id'].dataType.simpleString()}, code long"), "fingerprints")
    codes = stage_table(prints.groupBy("code").agg(F.min("id").alias("id")), "fingerprint_codes")
    groups = _field_groups(codes, group_members).repartition("field", "value").sortWithinPartitions("field", "value")
    stars = component_stars(groups.mapInArrow(_links, "a long, b long"))
    placed = codes.join(stars.withColumnRenamed("vertex", "code"), "code", "left").select("code", "id", F.coalesce("component", "code").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    found = prints.join(placed.join(smallest, "component").select("code", "component_id"), "code")
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of the ``documents`` table."""
    return fingerprint_groups(spark.read.parquet(table_path(base, "documents")))
