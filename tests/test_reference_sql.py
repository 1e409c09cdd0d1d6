"""Every job that has reference SQL gives exactly the rows DuckDB computes from it."""

from __future__ import annotations

import duckdb
import pytest

from tallygraph.plans import corpus, documents, follows, friends, patterns, search, tallies, vocabulary
from tallygraph.streaming import corpus as corpus_streams
from tallygraph.streaming import graph as graph_streams

TABLES = ["doc_lines", "raw_files", "skip_patterns", "friend_lists", "follow_changes", "word_tallies", "documents"]

CASES = [
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.word_count_space_split, corpus.WORD_COUNT_SPACE_SPLIT_SQL),
    (corpus.distinct_words, corpus.DISTINCT_WORDS_SQL),
    (corpus.line_word_totals, corpus.LINE_WORD_TOTALS_SQL),
    (corpus.file_line_word_totals, corpus.FILE_LINE_WORD_TOTALS_SQL),
    (corpus.per_file_word_counts, corpus.PER_FILE_WORD_COUNTS_SQL),
    (corpus.word_frequency, corpus.WORD_FREQUENCY_SQL),
    (corpus.word_frequency_multi_input, corpus.WORD_FREQUENCY_MULTI_INPUT_SQL),
    (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.word_inverted_index, corpus.WORD_INVERTED_INDEX_SQL),
    (corpus.top_words_per_collection, corpus.TOP_WORDS_PER_COLLECTION_SQL),
    (corpus.daily_word_counts, corpus.DAILY_WORD_COUNTS_SQL),
    (corpus.bigram_count, corpus.BIGRAM_COUNT_SQL),
    (corpus.shared_vocabulary, corpus.SHARED_VOCABULARY_SQL),
    (corpus.tf_idf_per_file, corpus.TF_IDF_PER_FILE_SQL),
    (corpus.word_collocations, corpus.WORD_COLLOCATIONS_SQL),
    (corpus.collection_vocabulary_growth, corpus.COLLECTION_VOCABULARY_GROWTH_SQL),
    (corpus.write_key_value, corpus.WRITE_KEY_VALUE_SQL),
    (corpus.write_sorted_ranking, corpus.WRITE_SORTED_RANKING_SQL),
    (corpus.tally_file_round_trip, corpus.TALLY_FILE_ROUND_TRIP_SQL),
    (documents.document_word_count, documents.DOCUMENT_WORD_COUNT_SQL),
    (documents.document_word_frequency_by_lang, documents.DOCUMENT_WORD_FREQUENCY_BY_LANG_SQL),
    (documents.document_line_word_totals, documents.DOCUMENT_LINE_WORD_TOTALS_SQL),
    (patterns.read_skip_patterns, patterns.READ_SKIP_PATTERNS_SQL),
    (tallies.word_frequency_from_tallies, tallies.WORD_FREQUENCY_FROM_TALLIES_SQL),
    (tallies.merge_word_tallies, tallies.MERGE_WORD_TALLIES_SQL),
    (tallies.consolidate_word_tallies, tallies.CONSOLIDATE_WORD_TALLIES_SQL),
    (friends.adjacency_edges, friends.ADJACENCY_EDGES_SQL),
    (friends.read_adjacency, friends.READ_ADJACENCY_SQL),
    (friends.validate_friend_lists, friends.VALIDATE_FRIEND_LISTS_SQL),
    (friends.invert_adjacency, friends.INVERT_ADJACENCY_SQL),
    (friends.neighbor_pairs, friends.NEIGHBOR_PAIRS_SQL),
    (friends.common_neighbors, friends.COMMON_NEIGHBORS_SQL),
    (friends.common_neighbors_distinct, friends.COMMON_NEIGHBORS_DISTINCT_SQL),
    (friends.common_neighbors_top_pairs, friends.COMMON_NEIGHBORS_TOP_PAIRS_SQL),
    (friends.format_common_neighbors, friends.FORMAT_COMMON_NEIGHBORS_SQL),
    (friends.mutual_friend_counts, friends.MUTUAL_FRIEND_COUNTS_SQL),
    (friends.friend_jaccard, friends.FRIEND_JACCARD_SQL),
    (friends.friend_recommendations, friends.FRIEND_RECOMMENDATIONS_SQL),
    (friends.reciprocal_pairs, friends.RECIPROCAL_PAIRS_SQL),
    (friends.friend_degrees, friends.FRIEND_DEGREES_SQL),
    (friends.most_listed_friends, friends.MOST_LISTED_FRIENDS_SQL),
    (friends.triangle_count, friends.TRIANGLE_COUNT_SQL),
    (friends.two_hop_reach, friends.TWO_HOP_REACH_SQL),
    (follows.apply_follow_changes, follows.APPLY_FOLLOW_CHANGES_SQL),
    (follows.common_neighbors_current, follows.COMMON_NEIGHBORS_CURRENT_SQL),
    (follows.follow_history, follows.FOLLOW_HISTORY_SQL),
    (follows.mutual_friend_history, follows.MUTUAL_FRIEND_HISTORY_SQL),
    (search.search_files, search.SEARCH_FILES_SQL),
    (vocabulary.surging_words, vocabulary.SURGING_WORDS_SQL),
    (vocabulary.collection_keywords, vocabulary.COLLECTION_KEYWORDS_SQL),
    (corpus_streams.stream_word_count, corpus.WORD_COUNT_SQL),
    (corpus_streams.stream_collection_totals, corpus_streams.STREAM_COLLECTION_TOTALS_SQL),
    (corpus_streams.stream_late_lines, corpus_streams.STREAM_LATE_LINES_SQL),
    (graph_streams.stream_mutual_friend_counts, graph_streams.STREAM_MUTUAL_FRIEND_COUNTS_SQL),
    (graph_streams.stream_friend_recommendations, graph_streams.STREAM_FRIEND_RECOMMENDATIONS_SQL),
    (graph_streams.stream_ingest_friend_lists, friends.READ_ADJACENCY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    base = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    base, con = tables
    expected = _sorted(con.sql(sql).fetchall())
    got = _sorted(job(spark, base).collect())
    assert got == expected
