"""Jobs from a folder of text files to a folder of text output.

Both take the input and the output folder as arguments.  Files may be plain
or gzip-compressed; those whose names start with ``_`` or ``.`` are skipped.
The output is sorted over all of its part files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators.counting import sort_by_key
from tallygraph.operators.pairs import collect_repeated, member_pairs
from tallygraph.plans.corpus import input_words, normalized_word_counts
from tallygraph.plans.friends import common_neighbor_records
from tallygraph.sources import sinks
from tallygraph.sources.adjacency import list_edges, parse_adjacency
from tallygraph.sources.files import read_text_files
from tallygraph.sources.patterns import read_pattern_file

log = logging.getLogger(__name__)


def count_text_folder(
    spark: SparkSession, folder: str, out: str, pattern_file: str | None = None, case_sensitive: bool = True
) -> DataFrame:
    """Count the words of all files in ``folder`` into ``word<TAB>count`` lines, sorted by word.

    Matches of each pattern in ``pattern_file`` are deleted from every line
    first, in file order.  Fails if ``out`` exists.  The number of words counted
    goes to ``<out>/_COUNTERS`` and the log.  Returns word, cnt as written.
    """
    patterns = read_pattern_file(spark, pattern_file) if pattern_file else []
    counts = normalized_word_counts(read_text_files(spark, folder), patterns, case_sensitive)
    sinks.write_key_value(sort_by_key(counts, "word"), out, sinks.FAIL_IF_EXISTS, input_paths=[folder])
    written = sinks.split_last_tab(sinks.read_records(spark, out), "word", "cnt")
    total = input_words(written)
    sinks.write_counters(spark, out, {"input_words": total})
    log.info("count_text_folder input_words=%s", total)
    return written


def sorted_common_friends(edges: DataFrame) -> DataFrame:
    """person_a, person_b, friends of every pair, sorted by ``a-b``.

    The pairs are dealt out in that order before they are collected, so that they
    are shuffled once.
    """
    pairs = member_pairs(edges, ["friend"], "person").select(F.concat("person_a", F.lit("-"), "person_b").alias("pair"), "person_a", "person_b", "friend", "k")
    lists = pairs.repartitionByRange("pair").groupBy("pair", "person_a", "person_b").agg(collect_repeated("friend", "k").alias("friends"))
    return lists.sortWithinPartitions("pair").drop("pair")


def common_friends_text_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Common friends of every pair, from ``person:friend,...`` files to ``a-b<TAB>f1 f2 `` lines sorted by pair.

    An existing output is replaced.  Lines that can't be parsed go to
    ``<out>/_malformed``, which readers of the output skip.  Returns the written
    lines as ``record``.
    """
    sinks.refuse_overlap(out, [folder])
    lines = parse_adjacency(read_text_files(spark, folder))
    in_order = sorted_common_friends(list_edges(lines.where("well_formed")))
    sinks.write_records(common_neighbor_records(in_order), out, sinks.OVERWRITE)
    sinks.write_records(lines.where(~F.col("well_formed")).select("line"), f"{out}/_malformed", sinks.OVERWRITE)
    return sinks.read_records(spark, out).select(F.col("value").alias("record"))
