"""The people who share the most friends with each person, without pairing all who list a popular account.

An account listed by ``d`` people gives ``d*d`` pairs, nearly all of which share
nothing else and are alike in rank.  The most popular accounts are therefore not
paired.  Which of them a person lists is that person's kind, and whom the people
of one kind share the most popular accounts with is found once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.operators.counting import deal_out, top_k_per_group
from tallygraph.operators.pairs import member_pairs, salted_join
from tallygraph.session import stage_table

#: At most so many accounts make up the kinds, which are then at most ``2**POPULAR``.
POPULAR = 8
#: Accounts listed by fewer people are always paired.
POPULAR_LISTERS = 200


def closest_kinds(people: DataFrame, k: int) -> DataFrame:
    """person, other, popular: the first people by shared popular accounts, of equals the smallest ids.

    ``people`` has person, kind and n_listed.  Everyone gets themselves and all
    they list in excess of ``k``, so that ``k`` remain when those are left out.
    ``popular`` has a bit for each shared account, as the kinds do.
    """
    wanted = people.where("kind != 0").withColumn("wanted", F.col("n_listed") + F.lit(k + 1))
    # Both are bounded: the kinds by the number of popular accounts, and one number.
    kinds = [r.kind for r in wanted.select("kind").distinct().collect()]
    longest = wanted.agg(F.max("wanted")).first()[0]
    first = top_k_per_group(wanted.select("kind", F.col("person").alias("other")), ["kind"], [F.asc("other")], longest, spread=F.col("other"))
    seen_from = first.select(F.explode(F.array(*map(F.lit, kinds))).alias("from"), "kind", "other")
    shared = seen_from.select(F.col("from").alias("kind"), "other", F.col("from").bitwiseAND(F.col("kind")).alias("popular"))
    order = [F.desc(F.bit_count("popular")), F.asc("other")]
    ranked = stage_table(top_k_per_group(shared.where("popular != 0"), ["kind"], order, longest, "place", spread=F.col("other")), "closest_kinds")
    places = wanted.select("person", "kind", F.explode(F.sequence(F.lit(1), F.col("wanted").cast("int"))).alias("place"))
    return salted_join(places, ranked, ["kind", "place"], "person").where("person != other").select("person", "other", "popular")


def most_shared(
    sets: DataFrame,
    k: int,
    leave_out_listed: bool = False,
    popular: int = POPULAR,
    listers: int = POPULAR_LISTERS,
    with_friends: bool = False,
) -> DataFrame:
    """person, other, n_common, rank: the ``k`` people who share the most friends with each person.

    Of equals those with the smallest ids come first.  ``sets`` has each
    (person, friend) edge once.  With ``leave_out_listed``, people whom the person
    lists don't count.  Everyone who shares a less popular account is paired and
    counted in full; whoever shares popular ones only ranks by these alone.
    ``with_friends`` adds ``friends``, the sorted accounts that the two share.
    """
    sets = stage_table(sets.select("person", "friend").dropna(), "shared_friend_sets")
    sizes = stage_table(sets.groupBy("friend").agg(F.count(F.lit(1)).alias("n")), "listers")
    accounts = [r.friend for r in sizes.where(F.col("n") > listers).orderBy(F.desc("n"), "friend").limit(popular).collect()]
    n_pairs = sizes.where(~F.col("friend").isin(*accounts)).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    both = F.lit(0)
    if accounts:
        bits = F.create_map(*[F.lit(x) for n, a in enumerate(accounts) for x in (a, 1 << n)])
        kind = F.sum(F.coalesce(F.try_element_at(bits, "friend"), F.lit(0))).cast("int")
        people = stage_table(sets.groupBy("person").agg(kind.alias("kind"), F.count(F.lit(1)).alias("n_listed")), "kinds_of_people")
        others = sets.where(~F.col("friend").isin(*accounts)).join(people.select("person", "kind"), "person")
        pairs = member_pairs(others, ["friend"], "person", member_extra=["kind"], with_repeats=False)
        both = F.col("kind_a").bitwiseAND(F.col("kind_b"))
    else:
        pairs = member_pairs(sets, ["friend"], "person", with_repeats=False)
    sides = F.array(F.struct(F.col("person_a").alias("person"), F.col("person_b").alias("other")),
                    F.struct(F.col("person_b").alias("person"), F.col("person_a").alias("other")))
    labels = ["friend"] if with_friends else []
    found = pairs.select(F.explode(sides).alias("side"), both.alias("popular"), *labels).select("side.*", F.lit(1).alias("n"), "popular", *labels)
    if accounts:
        found = found.unionByName(closest_kinds(people, k).withColumn("n", F.lit(0)), allowMissingColumns=True)
    if leave_out_listed:
        listed = sets.select("person", F.col("friend").alias("other"), F.lit(None).cast("int").alias("n"), F.lit(0).alias("popular"))
        found = found.unionByName(listed, allowMissingColumns=True)
    # Dealt out by person once, the rows are counted, filtered and ranked where they are.
    dealt = deal_out(found, n_pairs, "person")
    if with_friends:
        pair = Window.partitionBy("person", "other")
        if leave_out_listed:
            dealt = dealt.withColumn("listed", F.max(F.col("n").isNull()).over(pair)).where("not listed")
        n_common = F.count("friend").over(pair) + F.bit_count("popular")
        best = Window.partitionBy("person").orderBy(F.desc("n_common"), F.asc("other"))
        top = dealt.withColumn("n_common", n_common).withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
        shared = [F.when(F.col("popular").bitwiseAND(F.lit(1 << n)) != 0, F.lit(a)) for n, a in enumerate(accounts)]
        friends = F.concat(F.collect_list("friend"), F.array_compact(F.array(*shared).cast("array<string>")))
        return top.groupBy("person", "other", "n_common", "rank", "popular").agg(F.array_sort(friends).alias("friends")).drop("popular")
    counts = dealt.groupBy("person", "other").agg(
        (F.sum("n") + F.bit_count(F.max("popular"))).alias("n_common"), F.max(F.col("n").isNull()).alias("listed"))
    return top_k_per_group(counts.where("not listed").drop("listed"), ["person"], [F.desc("n_common"), F.asc("other")], k, spread=F.col("other"))
