"""Exact copies of documents, found through an extendible hash index on shared files.

Texts are copies when they are equal after every run of ASCII white space is
replaced by one space.  A text's address is a 64-bit hash.  Entries of the index
lie in buckets named by the leading bits of the address.  A directory lists
them; while a bucket is overfull, the directory doubles and the bucket splits
on the next bit.

The directory sends every text to the task that owns its bucket.  Texts reach it
in the order of their addresses.  Those that share one are chained: each is
compared byte by byte with the entry it falls on, and a new text gets the next
place in the chain.  The index is written to the shared work folder.  Every
document then looks up its entry there, and documents with one entry are
copies.  A task sends on a text that it has just sent before only once, so a
very common text costs its owner one row for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.llm.row_choice import without_copies
from tallygraph.session import stage_table, table_path

BUCKET_ENTRIES = 256
#: Texts that a task remembers to have sent to their owners.
SENT_TEXTS = 1_000_000


def normalised_text(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def _cell(bits: int) -> Column:
    """The directory cell of an address: its leading ``bits``."""
    return F.shiftrightunsigned("address", 64 - bits).alias("cell")


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The bucket and its depth for every cell, and the number of address bits that name a cell.

    The directory doubles until no cell holds more than ``bucket_entries``
    entries.  A bucket is the largest range of cells that keeps to that size,
    which is what splitting overfull buckets one at a time leads to.  The
    directory has a few bytes for thousands of entries.
    """
    bits = max(1, (entries.count() // bucket_entries).bit_length())
    while True:
        filled = stage_table(entries.groupBy(_cell(bits)).agg(F.count(F.lit(1)).alias("n")), "bucket_sizes")
        if filled.where(F.col("n") > bucket_entries).isEmpty():
            break
        bits += 1
    ranges = filled.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftrightunsigned(cell, {bits} - depth), {bits} - depth)")
    )
    held = ranges.withColumn("held", F.sum("n").over(Window.partitionBy("depth", "bucket")))
    fitting = held.where(F.col("held") <= bucket_entries).groupBy("cell")
    return fitting.agg(F.min(F.struct("depth", "bucket")).alias("b")).select("cell", "b.depth", "b.bucket"), bits


def _sent_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out texts that the task has lately sent."""
    sent: set[bytes] = set()
    for batch in batches:
        new = []
        for digest in batch.column("digest").to_pylist():
            new.append(digest not in sent)
            sent.add(digest)
        if len(sent) > SENT_TEXTS:
            sent.clear()
        yield batch.filter(pa.array(new, pa.bool_()))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each different text, with its place in the chain of its address; texts come by address."""
    current, chain = None, {}
    for batch in batches:
        entries = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("bucket", "depth", "address", "digest")), batch.column("text"))
        for bucket, depth, address, digest, text in rows:
            if address != current:
                current, chain = address, {}
            if digest not in chain:
                entries.append((bucket, depth, address, digest, len(chain)))
                chain[digest] = text.as_py()
            elif chain[digest] != text.as_py():
                raise ValueError("different texts have the same SHA-256 digest; no document was dropped")
        if entries:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*entries), types)], names=["bucket", "depth", "address", "digest", "place"])


def copy_index(texts: DataFrame, addresses: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """bucket, depth, address, digest, place: one entry per different text, each bucket in address order.

    ``texts`` has the columns address, digest and text, ``addresses`` each address once.
    """
    directory, bits = bucket_directory(addresses, bucket_entries)
    routed = texts.mapInArrow(_sent_once, texts.schema).withColumn("cell", _cell(bits)).join(directory, "cell")
    owned = routed.select("bucket", "depth", "address", "digest", "text").repartition("bucket")
    chained = owned.sortWithinPartitions("bucket", "address").mapInArrow(_chained, "bucket long, depth int, address long, digest binary, place int")
    return stage_table(chained, "copy_index")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among the documents with the same text, and
    ``kept`` is true on exactly one of their rows, also when an id repeats.
    Null texts count as empty ones, and empty texts are copies of each other.
    A row without an id stays only if no copy of it has one.  Columns other
    than the two named are ignored.
    """
    text = docs.select(F.col(id_col).alias("id"), normalised_text(F.col(text_col)).alias("text"))
    address, digest = F.xxhash64("text").alias("address"), F.unhex(F.sha2("text", 256)).alias("digest")
    rows = stage_table(text.select("id", address, digest, F.monotonically_increasing_id().alias("row")), "text_addresses")
    index = copy_index(text.select(address, digest, "text"), stage_table(rows.select("address").distinct(), "index_addresses"))
    found = stage_table(rows.join(index.select("address", "digest", "place"), ["address", "digest"]), "found_entries")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    groups = stage_table(found.groupBy("address", "place").agg(first, F.count(F.lit(1)).alias("copies")), "copy_groups")
    return found.join(groups, ["address", "place"]).select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_copies(spark.read.parquet(table_path(base, "documents")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest id.

    Of rows that share an id, and of those without one, each is judged by its own text.
    """
    return without_copies(docs, exact_copies)
