"""Jobs over the adjacency-list table ``friend_lists``.

Lines ``person:friend,friend,...`` are parsed once per ``list_id`` (reloaded
copies count once).  The graph is directed and ids compare as strings by code
point, so ``'10' < '9'``.  Two edge views exist:

* the raw multigraph (``raw_edges``): every listed entry, repeats and empty
  entries kept, which the common-friends job and its stages use;
* the simple graph (``friend_sets``): distinct edges without empty entries or
  self-edges, i.e. the friend set ``out(p)`` of each person.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.text import format_list
from tallygraph.operators import graph, strong_components
from tallygraph.operators.counting import top_k_per_group
from tallygraph.operators.pairs import collect_repeated, member_pairs
from tallygraph.operators.reach import reached_pairs, widest_reach
from tallygraph.operators.shared_friends import most_shared
from tallygraph.operators.sketches import minhash_similar_pairs
from tallygraph.session import run_folder
from tallygraph.sources import sinks
from tallygraph.sources.adjacency import (
    list_edges,
    malformed_lines,
    simple_edges,
    well_formed_lists,
)
from tallygraph.sources.tables import friend_list_lines

POPULAR_ACCOUNT = "1"


def _lists(spark: SparkSession, base: str) -> DataFrame:
    return well_formed_lists(friend_list_lines(spark, base))


def raw_edges(spark: SparkSession, base: str) -> DataFrame:
    """person, friend for every listed entry of every well-formed line."""
    return list_edges(_lists(spark, base))


def friend_sets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct person -> friend edges without empty entries or self-edges."""
    return simple_edges(raw_edges(spark, base))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so later writes reuse it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ----------------------------------------------------------- parsing stages

def adjacency_edges(spark: SparkSession, base: str) -> DataFrame:
    """person, friend: one row per listed entry, repeats kept."""
    return raw_edges(spark, base)


def read_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """list_id, person, friends (entries in line order) per well-formed line."""
    return _lists(spark, base)


def validate_friend_lists(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """list_id, source, line_no, line of malformed lines, written to a quarantine table."""
    out = out or run_folder(spark, "friend_list_quarantine")
    bad = malformed_lines(friend_list_lines(spark, base, ("source", "line_no", "line")))
    return _materialize(bad.select("list_id", "source", "line_no", "line"), out)


def invert_adjacency_table(edges: DataFrame) -> DataFrame:
    """friend, persons: everyone listing each entry, one element per edge, sorted."""
    return edges.groupBy("friend").agg(F.array_sort(F.collect_list("person")).alias("persons"))


def invert_adjacency(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Inverted index of the friend graph, also written as ``friend<TAB>p1,p2,`` lines."""
    out = out or run_folder(spark, "invert_adjacency")
    index = _materialize(invert_adjacency_table(raw_edges(spark, base)), f"{out}/table")
    records = index.select(F.concat("friend", F.lit("\t"), format_list("persons", ",")).alias("value"))
    sinks.write_records(records, f"{out}/text", sinks.OVERWRITE)
    return index


# ------------------------------------------------------- common-friends job

def neighbor_pairs_table(edges: DataFrame) -> DataFrame:
    """person_a, person_b, friend with weight k: position pairs i < j per friend."""
    return member_pairs(edges, ["friend"], "person", with_repeats=True).select(
        "person_a", "person_b", "friend", "k"
    )


def neighbor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """person_a, person_b, friend: one row per position pair, repeats kept."""
    pairs = neighbor_pairs_table(raw_edges(spark, base))
    return pairs.select("person_a", "person_b", F.explode(F.array_repeat("friend", F.col("k").cast("int"))).alias("friend"))


def common_neighbors_table(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """person_a, person_b, friends: the entries both list, sorted.

    By default repeated edges multiply (``m*n`` per friend, ``m*(m-1)/2`` for
    the self-pair); with ``distinct`` edges count once and self-pairs vanish.
    """
    pairs = member_pairs(edges, ["friend"], "person", with_repeats=not distinct)
    # Lists don't shrink before the shuffle, and plain rows are smaller there than lists of one.
    pairs = pairs.select("person_a", "person_b", "friend", "k").repartition("person_a", "person_b")
    return pairs.groupBy("person_a", "person_b").agg(collect_repeated("friend", "k").alias("friends"))


def common_neighbor_records(pairs: DataFrame) -> DataFrame:
    """record ``a-b<TAB>f1 f2 `` per pair, every friend followed by a space."""
    return pairs.select(
        F.concat("person_a", F.lit("-"), "person_b", F.lit("\t"), format_list("friends", " ")).alias("record")
    )


def common_neighbors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Common friends of every pair, from raw adjacency lines.

    Malformed lines go to ``<out>/quarantine`` with their list_id instead of
    stopping the job; the result is written as ``a-b<TAB>f1 f2 `` text lines
    under ``<out>/text`` (replaced) and returned.
    """
    out = out or run_folder(spark, "common_neighbors")
    lines = friend_list_lines(spark, base, ("source", "line_no", "line"))
    malformed_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    result = _materialize(common_neighbors_table(list_edges(well_formed_lists(lines))), f"{out}/table")
    sinks.write_records(common_neighbor_records(result).withColumnRenamed("record", "value"),
                        f"{out}/text", sinks.OVERWRITE)
    return result


def common_neighbors_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Common friends per pair a < b with duplicate edges removed first."""
    return common_neighbors_table(raw_edges(spark, base), distinct=True)


def format_common_neighbors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """record per pair in the ``a-b<TAB>f1 f2 `` text format, written as text files."""
    out = out or run_folder(spark, "format_common_neighbors")
    records = common_neighbor_records(common_neighbors_table(raw_edges(spark, base)))
    sinks.write_records(records, out, sinks.OVERWRITE)
    return sinks.read_records(spark, out).select(F.col("value").alias("record"))


# ------------------------------------------------------ friend-set measures

def mutual_counts_table(sets: DataFrame) -> DataFrame:
    """person_a, person_b, n_common for pairs a < b sharing a friend."""
    pairs = member_pairs(sets, ["friend"], "person", with_repeats=False)
    return pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("n_common"))


def mutual_friend_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct friends each pair a < b has in common."""
    return mutual_counts_table(friend_sets(spark, base))


def friend_jaccard(spark: SparkSession, base: str) -> DataFrame:
    """person_a, person_b, jaccard = |out(a) & out(b)| / |out(a) | out(b)|.

    Each edge carries its person's out-degree into the pair join, so the union
    size needs no further join of the (large) pair table.
    """
    sets = friend_sets(spark, base)
    deg = sets.groupBy("person").agg(F.count(F.lit(1)).alias("deg"))
    pairs = member_pairs(sets.join(deg, "person"), ["friend"], "person", member_extra=["deg"], with_repeats=False)
    agg = pairs.groupBy("person_a", "person_b").agg(
        F.count(F.lit(1)).alias("inter"), F.first("deg_a").alias("da"), F.first("deg_b").alias("db")
    )
    return agg.select("person_a", "person_b",
                      (F.col("inter") / (F.col("da") + F.col("db") - F.col("inter"))).alias("jaccard"))


def approx_friend_jaccard(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with high friend-set similarity found by MinHash LSH, not all pairs."""
    return minhash_similar_pairs(friend_sets(spark, base))


def shared_counts_per_person(pairs: DataFrame, other: str) -> DataFrame:
    """person, ``other``, n_common: every pair of ``pairs`` (person_a, person_b, n_common) seen from both sides."""
    sides = F.array(F.struct(F.col("person_a").alias("person"), F.col("person_b").alias(other)),
                    F.struct(F.col("person_b").alias("person"), F.col("person_a").alias(other)))
    return pairs.select(F.explode(sides).alias("side"), "n_common").select("side.*", "n_common")


def common_neighbors_top_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """person, rank, other, n_common, friends: the ``k`` people who share the most listed entries with each person.

    The shared entries come along with the pairs, which are made from them.
    """
    top = most_shared(raw_edges(spark, base).distinct(), k, with_friends=True)
    return top.select("person", F.col("rank").cast("int"), "other", "n_common", "friends")


def candidates(sets: DataFrame) -> DataFrame:
    """person, candidate, n_common: everyone who shares a friend with a person and isn't listed by them yet."""
    return shared_counts_per_person(mutual_counts_table(sets), "candidate").join(
        sets.select("person", F.col("friend").alias("candidate")), ["person", "candidate"], "left_anti"
    )


def top_candidates(sets: DataFrame, k: int) -> DataFrame:
    """person, rank, candidate, n_common: the ``k`` people not yet listed who share the most friends.

    ``sets`` has each (person, friend) edge once.
    """
    top = most_shared(sets, k, leave_out_listed=True)
    return top.select("person", F.col("rank").cast("int"), F.col("other").alias("candidate"), F.col("n_common").cast("bigint"))


def friend_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """person, rank, candidate, n_common: the top ``k`` people not yet listed."""
    return top_candidates(friend_sets(spark, base), k)


def reciprocal_pairs(spark: SparkSession, base: str) -> DataFrame:
    """person_a < person_b where each lists the other."""
    sets = friend_sets(spark, base)
    fwd = sets.where(F.col("person") < F.col("friend")).select(
        F.col("person").alias("person_a"), F.col("friend").alias("person_b"))
    back = sets.where(F.col("friend") < F.col("person")).select(
        F.col("friend").alias("person_a"), F.col("person").alias("person_b"))
    return fwd.join(back, ["person_a", "person_b"], "left_semi")


def friend_degrees(spark: SparkSession, base: str) -> DataFrame:
    """id, out_degree, in_degree over the simple graph."""
    sets = friend_sets(spark, base)
    out_deg = sets.groupBy(F.col("person").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = sets.groupBy(F.col("friend").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_deg.join(in_deg, "id", "full_outer").select(
        "id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def most_listed_friends(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """rank, friend, n_listers: the ``k`` ids listed by the most people."""
    sets = friend_sets(spark, base)
    listers = sets.groupBy("friend").agg(F.count(F.lit(1)).alias("n_listers"))
    top = listers.orderBy(F.desc("n_listers"), F.asc("friend")).limit(k)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"], [F.desc("n_listers"), F.asc("friend")], k)
    return ranked.select(F.col("rank").cast("int"), "friend", F.col("n_listers").cast("bigint"))


def announcement_accounts(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """rank, account, n_new, n_reached: accounts that together reach the most people, each adding as many as possible."""
    chosen = widest_reach(friend_sets(spark, base), k)
    reached = accumulate(n for _, n in chosen)
    rows = [(rank, account, n, total) for rank, ((account, n), total) in enumerate(zip(chosen, reached), start=1)]
    return spark.createDataFrame(rows, "rank int, account string, n_new long, n_reached long")


# ------------------------------------------------------------ graph algorithms

def triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """id, triangles in the undirected simple graph."""
    return graph.triangle_counts(friend_sets(spark, base))


def two_hop_reach(spark: SparkSession, base: str) -> DataFrame:
    """person, n_reach: distinct ids reachable in one or two steps."""
    return graph.two_hop_reach(friend_sets(spark, base))


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """vertex, component (smallest id of its undirected component)."""
    return graph.connected_components(friend_sets(spark, base))


def strongly_connected_components(spark: SparkSession, base: str) -> DataFrame:
    """vertex, component: circles of people who all reach one another by following, named by their smallest id."""
    return strong_components.strongly_connected_components(friend_sets(spark, base))


def pagerank(spark: SparkSession, base: str) -> DataFrame:
    """vertex, rank: stationary PageRank with damping 0.85."""
    return graph.pagerank(friend_sets(spark, base))


def degrees_of_separation(spark: SparkSession, base: str) -> DataFrame:
    """steps, approx_pairs: how many pairs of people are connected within one, two, three and more follow steps."""
    return reached_pairs(friend_sets(spark, base))


def hops_to_popular(spark: SparkSession, base: str, target: str = POPULAR_ACCOUNT) -> DataFrame:
    """vertex, hops: fewest follow steps to the popular account."""
    return graph.hops_to(friend_sets(spark, base), target)


def label_propagation_communities(spark: SparkSession, base: str, rounds: int = 5) -> DataFrame:
    """vertex, community from majority-label propagation."""
    return graph.label_propagation(friend_sets(spark, base), rounds)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views under their names,
# compared with the jobs in the tests.  Ids order by code point in both.

ADJACENCY_CTES = (
    "fl AS (SELECT DISTINCT list_id, source, line_no, line FROM friend_lists), "
    "parts AS (SELECT list_id, source, line_no, line, CASE WHEN line <> '' AND rtrim(line, ':') = '' "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(line, ':'), ':') END AS f FROM fl), "
    "adj AS (SELECT list_id, f[1] AS person, CASE WHEN f[2] <> '' AND rtrim(f[2], ',') = '' "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(f[2], ','), ',') END AS friends FROM parts WHERE len(f) >= 2), "
    "edges AS (SELECT person, unnest(friends) AS friend FROM adj), "
    "sets AS (SELECT DISTINCT person, friend FROM edges WHERE friend <> '' AND person <> friend), "
    "pos AS (SELECT person, friend, row_number() OVER (PARTITION BY friend ORDER BY person) AS i FROM edges), "
    "mutual AS (SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_common "
    "FROM sets a JOIN sets b ON a.friend = b.friend AND a.person < b.person GROUP BY 1, 2)"
)


def _with(body: str) -> str:
    return "WITH " + ADJACENCY_CTES + " " + body


ADJACENCY_EDGES_SQL = _with("SELECT person, friend FROM edges")
READ_ADJACENCY_SQL = _with("SELECT list_id, person, friends FROM adj")
VALIDATE_FRIEND_LISTS_SQL = _with("SELECT list_id, source, line_no, line FROM parts WHERE len(f) < 2")
INVERT_ADJACENCY_SQL = _with("SELECT friend, list_sort(list(person)) AS persons FROM edges GROUP BY friend")
NEIGHBOR_PAIRS_SQL = _with(
    "SELECT a.person AS person_a, b.person AS person_b, a.friend FROM pos a JOIN pos b "
    "ON a.friend = b.friend AND a.i < b.i"
)
COMMON_NEIGHBORS_SQL = _with(
    "SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS friends "
    "FROM pos a JOIN pos b ON a.friend = b.friend AND a.i < b.i GROUP BY 1, 2"
)
COMMON_NEIGHBORS_DISTINCT_SQL = _with(
    ", de AS (SELECT DISTINCT person, friend FROM edges) "
    "SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS friends "
    "FROM de a JOIN de b ON a.friend = b.friend AND a.person < b.person GROUP BY 1, 2"
)
COMMON_NEIGHBORS_TOP_PAIRS_SQL = _with(
    ", de AS (SELECT DISTINCT person, friend FROM edges), "
    "pairs AS (SELECT a.person, b.person AS other, count(*) AS n_common, list_sort(list(a.friend)) AS friends "
    "FROM de a JOIN de b ON a.friend = b.friend AND a.person <> b.person GROUP BY 1, 2) "
    "SELECT person, rank, other, n_common, friends FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY person ORDER BY n_common DESC, other) AS INTEGER) AS rank FROM pairs) WHERE rank <= 10"
)
FORMAT_COMMON_NEIGHBORS_SQL = _with(
    ", cn AS (SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS friends "
    "FROM pos a JOIN pos b ON a.friend = b.friend AND a.i < b.i GROUP BY 1, 2) "
    "SELECT person_a || '-' || person_b || chr(9) || array_to_string(friends, ' ') || ' ' AS record FROM cn"
)
MUTUAL_FRIEND_COUNTS_SQL = _with("SELECT person_a, person_b, n_common FROM mutual")
FRIEND_JACCARD_SQL = _with(
    ", deg AS (SELECT person, count(*) AS d FROM sets GROUP BY person) "
    "SELECT m.person_a, m.person_b, m.n_common / (da.d + db.d - m.n_common) AS jaccard FROM mutual m "
    "JOIN deg da ON da.person = m.person_a JOIN deg db ON db.person = m.person_b"
)
FRIEND_RECOMMENDATIONS_SQL = _with(
    ", both_ways AS (SELECT person_a AS person, person_b AS candidate, n_common FROM mutual "
    "UNION ALL SELECT person_b, person_a, n_common FROM mutual), "
    "fresh AS (SELECT * FROM both_ways w WHERE NOT EXISTS (SELECT 1 FROM sets s "
    "WHERE s.person = w.person AND s.friend = w.candidate)), "
    "r AS (SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY n_common DESC, candidate) AS INTEGER) "
    "AS rank, candidate, n_common FROM fresh) SELECT * FROM r WHERE rank <= 10"
)
RECIPROCAL_PAIRS_SQL = _with(
    "SELECT a.person AS person_a, a.friend AS person_b FROM sets a JOIN sets b "
    "ON a.person = b.friend AND a.friend = b.person WHERE a.person < a.friend"
)
FRIEND_DEGREES_SQL = _with(
    ", o AS (SELECT person AS id, count(*) AS out_degree FROM sets GROUP BY 1), "
    "i AS (SELECT friend AS id, count(*) AS in_degree FROM sets GROUP BY 1) "
    "SELECT coalesce(o.id, i.id) AS id, coalesce(out_degree, 0) AS out_degree, "
    "coalesce(in_degree, 0) AS in_degree FROM o FULL OUTER JOIN i ON o.id = i.id"
)
MOST_LISTED_FRIENDS_SQL = _with(
    ", n AS (SELECT friend, count(*) AS n_listers FROM sets GROUP BY friend), "
    "r AS (SELECT CAST(row_number() OVER (ORDER BY n_listers DESC, friend) AS INTEGER) AS rank, friend, n_listers "
    "FROM n) SELECT * FROM r WHERE rank <= 100"
)
TRIANGLE_COUNT_SQL = _with(
    ", und AS (SELECT person AS a, friend AS b FROM sets UNION SELECT friend, person FROM sets), "
    "t AS (SELECT e1.a AS id, count(*) AS triangles FROM und e1 JOIN und e2 ON e1.a = e2.a AND e1.b < e2.b "
    "JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b GROUP BY 1) "
    "SELECT v.a AS id, coalesce(t.triangles, 0) AS triangles FROM (SELECT DISTINCT a FROM und) v "
    "LEFT JOIN t ON t.id = v.a"
)
TWO_HOP_REACH_SQL = _with(
    ", r AS (SELECT person AS p, friend AS r FROM sets UNION "
    "SELECT s1.person, s2.friend FROM sets s1 JOIN sets s2 ON s1.friend = s2.person) "
    "SELECT p AS person, count(*) AS n_reach FROM r WHERE r <> p GROUP BY p"
)
