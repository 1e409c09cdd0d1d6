"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``.  Each takes what the one before it
kept and returns documents in the columns of the ``documents`` table; the last
returns the packed pieces.  Every stage's result is written to the shared work
folder and read again, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygraph.llm.exact_copies import drop_exact_copies
from tallygraph.llm.near_duplicates import drop_near_duplicates
from tallygraph.llm.sequence_packing import default_vocabulary, pack_documents
from tallygraph.llm.source_mixing import mix_documents
from tallygraph.llm.toxicity import drop_toxic_documents
from tallygraph.session import stage_table, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grammar fitted to the ``labels`` table finds likelier toxic than not go."""
    return drop_toxic_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text stays."""
    return drop_exact_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
