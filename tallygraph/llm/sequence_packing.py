"""Packing tokenised documents into training sequences by best-two-fit.

A sequence is filled greedily, always with the longest waiting piece that
fits.  If room is left, the smallest piece in it gives way to two waiting
pieces that together fill the larger gap more tightly.

Each task first packs the documents of its own partition.  Pieces wait in a
pool of bounded size and go on waiting until better partners come.  At the end
of a partition the pieces of sequences that would stay loosely filled are left
over; those of all partitions are packed again together, in as few tasks as
their pools allow.  The number of sequences thus hardly depends on how the
table is divided.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallygraph.llm.tokens import PieceTokenizer
from tallygraph.session import stage_table, table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Tokens that may wait in a task; half of them are packed when it is full.
POOL_TOKENS = 8_000_000
#: A sequence with more room than this is loosely filled.
LOOSE_ROOM = 8
VOCABULARY_FILE = "byte_bpe_50k.json"

PACKED_COLUMNS = "piece int, start long, length long, ids binary, sequence_id long, offset long"


class Pool:
    """Waiting pieces by length, with a bit for every length that has one."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.waiting: list[list] = [[] for _ in range(capacity + 1)]
        self.lengths = 0
        self.tokens = 0

    def add(self, length: int, piece: object) -> None:
        self.waiting[length].append(piece)
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, length: int) -> tuple[int, object]:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        return length, piece

    def longest(self, room: int) -> int:
        """The largest waiting length of at most ``room``; 0 if there is none."""
        return max(0, (self.lengths & ((2 << room) - 1)).bit_length() - 1)

    def best_two(self, room: int, more_than: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum of at most ``room`` that exceeds ``more_than``."""
        best, pair = more_than, None
        a = self.longest(room - 1)
        while 2 * a > best:
            b = self.longest(min(a, room - a))
            if b == a and len(self.waiting[a]) < 2:
                b = self.longest(a - 1)
            if b and a + b > best:
                best, pair = a + b, (a, b)
                if best == room:
                    break
            a = self.longest(a - 1)
        return pair

    def fill(self) -> list[tuple[int, object]]:
        """The pieces of one sequence, taken from the pool."""
        chosen, room = [], self.capacity
        while length := self.longest(room):
            chosen.append(self.take(length))
            room -= length
        while room and chosen:
            smallest = min(range(len(chosen)), key=lambda k: chosen[k][0])
            length = chosen[smallest][0]
            pair = self.best_two(room + length, length)
            if pair is None:
                break
            self.add(*chosen.pop(smallest))
            chosen += [self.take(n) for n in pair]
            room += length - sum(pair)
        return chosen


#: Name of the document, number of the piece, its start in the document, and its ids.
Piece = tuple[object, int, int, np.ndarray]


def cut_document(name: object, ids: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Iterator[Piece]:
    """The pieces of a document.  It is cut from its end into full ones, so only the first can be shorter."""
    first = len(ids) % capacity
    starts = [0] * bool(first) + list(range(first, len(ids), capacity))
    for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
        yield name, k, start, ids[start:end]


def fill_sequences(
    pieces: Iterator[Piece], capacity: int = SEQUENCE_TOKENS, pool_tokens: int = POOL_TOKENS, loose_room: int = LOOSE_ROOM
) -> Iterator[tuple[list[tuple[Piece, int]], bool]]:
    """Sequences of pieces and their offsets, and whether each is loosely filled, which only the last ones can be."""
    pool = Pool(capacity)

    def sequence() -> tuple[list[tuple[Piece, int]], int]:
        placed, offset = [], 0
        for length, piece in pool.fill():
            placed.append((piece, offset))
            offset += length
        return placed, capacity - offset

    for piece in pieces:
        if len(piece[3]) == capacity:
            yield [(piece, 0)], False
            continue
        pool.add(len(piece[3]), piece)
        if pool.tokens > pool_tokens:
            while pool.tokens > pool_tokens // 2:
                yield sequence()[0], False
    while pool.tokens:
        placed, room = sequence()
        yield placed, room > loose_room


def _pack(pieces: Iterator[Piece], first_sequence: int, keep_loose: bool, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows of the packed pieces; loosely filled sequences have no number unless ``keep_loose``."""
    rows: list[tuple] = []
    names = ["id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    for number, (placed, loose) in enumerate(fill_sequences(pieces), start=first_sequence):
        sequence = None if loose and not keep_loose else number
        for (name, piece, start, ids), offset in placed:
            rows.append((name, piece, start, len(ids), ids.astype("<u4").tobytes(), sequence, offset))
        if len(rows) >= 2000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id, piece, start, length, ids, sequence_id and offset.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizer.json``; the
    driver reads it and sends its few megabytes to the tasks.  ``ids`` holds
    the piece's token ids as little-endian unsigned 32-bit numbers.  Every
    document ends with token 0, so a null or empty text is one token.
    Repeated and missing ids make no difference, and columns other than the
    two named are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType
    schema = f"id {id_type.simpleString()}, {PACKED_COLUMNS}"
    types = [to_arrow_type(id_type), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(sent.value)
        end = np.array([END_OF_DOCUMENT], dtype=np.uint32)
        pieces = (
            piece for batch in batches for name, ids in zip(batch.column("id"), tokenizer.encode(batch.column("text")))
            for piece in cut_document(name.as_py(), np.concatenate((ids, end)))
        )
        return _pack(pieces, TaskContext.get().partitionId() << 40, False, types)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("id", "piece", "start", "ids")
        pieces = (
            (name, piece, start, np.frombuffer(ids, "<u4"))
            for batch in batches for name, piece, start, ids in zip(*(batch.column(c).to_pylist() for c in columns))
        )
        # Numbers above those of all partitions before.
        return _pack(pieces, (1 << 62) + (TaskContext.get().partitionId() << 40), True, types)

    packed = stage_table(docs.mapInArrow(pack, schema), "packed_pieces")
    left = packed.where("sequence_id is null")
    tasks = -(-(left.agg(F.sum("length")).first()[0] or 0) // POOL_TOKENS)
    if tasks:
        packed = packed.where("sequence_id is not null").unionByName(left.repartition(tasks).mapInArrow(pack_again, schema))
    return packed.withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(table_path(base, "documents")), default_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
