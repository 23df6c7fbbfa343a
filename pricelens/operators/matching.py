"""Find the items that offers without a code most likely mean, by their descriptions.

Two descriptions are compared as sets of words.  Each set lists its words rare
ones first; sets that are similar enough have words in common among the first
few.  Descriptions of goods are short and built from a few hundred words that all
are frequent, so short sets are joined on several common words at a time.  Long sets
are joined on one word and the other set's size, so a word that nearly every
description has brings together only sets in which it is listed early.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE_CHARS
from ..session import materialize

# Sets of up to this many words are joined on several words at a time.
SHORT_SET = 16
# At most this many word combinations stand for a set towards sets of one size.
MOST_COMBINATIONS = 20


def word_set(description: str) -> Column:
    """The distinct words of a text in lower case, sorted; null and blank texts have none."""
    words = F.split(F.lower(F.coalesce(description, F.lit(""))), f"[{WHITE_SPACE_CHARS}]+")
    return F.array_sort(F.array_distinct(F.array_remove(words, "")))


def _with_sets(rows: DataFrame) -> DataFrame:
    """With the description's word set and an id for it; rows without words are left out."""
    words = rows.withColumn("words", word_set("description")).where(F.size("words") > 0)
    return words.withColumn("set_id", F.sha2(F.array_join("words", " "), 256))


def _ranked(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """``set_id, ranked, size``: the words of each set with their counts, rare ones first."""
    return (
        sets.select("set_id", F.explode("words").alias("word")).join(counts, "word")
        .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n_sets", "word"))).alias("ranked"))
        .withColumn("size", F.size("ranked"))
    )


def _first_words(ranked: DataFrame, percent: int) -> DataFrame:
    """``set_id, size, word, rest``: the rare words of each set, one of which any similar set has too.

    ``rest`` is how many words follow in the set's order.
    """
    first = F.slice("ranked", F.lit(1), F.expr(f"cast(size - (size * {percent} + 99) div 100 + 1 as int)"))
    return ranked.select("set_id", "size", F.posexplode(first).alias("at", "entry")).select(
        "set_id", "size", F.col("entry.word").alias("word"), (F.col("size") - F.col("at") - 1).alias("rest")
    )


def _combinations(spark: SparkSession, percent: int) -> DataFrame:
    """``size, other_size, places``: the words by which a short set is found from sets of another size.

    Similar sets of these sizes have ``common`` words in common.  So the first ``n`` of
    those are among the first ``size - common + n`` words of either set.  The larger
    ``n``, the fewer sets meet that are not similar.
    """
    rows = []
    for size in range(1, SHORT_SET + 1):
        for other in range(1, SHORT_SET + 1):
            common = -(-percent * (size + other) // (100 + percent))
            spare = max(size, other) - common
            if common > min(size, other):
                continue
            n = max((n for n in range(1, common + 1) if comb(spare + n, n) <= MOST_COMBINATIONS), default=1)
            rows += [(size, other, list(places)) for places in combinations(range(size - common + n), n)]
    return spark.createDataFrame(rows, "size int, other_size int, places array<int>")


def _short_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """``left_id, right_id`` of short sets (ranked) that may be similar; all that are similar are among them."""
    places = F.broadcast(_combinations(left.sparkSession, percent))
    words = F.array_join(F.transform("places", lambda at: F.get("ranked", at)["word"]), " ")
    keys = lambda sets: sets.join(places, "size").select("set_id", "size", "other_size", F.xxhash64(words).alias("key"))
    a = keys(left).toDF("left_id", "left_size", "right_size", "key")
    b = keys(right).toDF("right_id", "right_size", "left_size", "key")
    return a.join(b, ["left_size", "right_size", "key"]).select("left_id", "right_id")


def _long_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """``left_id, right_id`` of sets (ranked) that may be similar, where at least one is long."""
    sizes = F.expr(f"explode(sequence((size * {percent} + 99) div 100, size * 100 div {percent}))")
    # Sets that are too short for any long one are left out.
    near = F.col("size") * 100 > SHORT_SET * percent
    a = _first_words(left.where(near), percent).select(
        F.col("set_id").alias("left_id"), F.col("size").alias("left_size"), "word", F.col("rest").alias("left_rest"),
        sizes.alias("size"),
    ).where(F.greatest("left_size", "size") > SHORT_SET)
    b = _first_words(right.where(near), percent).select(
        F.col("set_id").alias("right_id"), F.col("size").cast("long").alias("size"), "word", "rest"
    )
    # The first common word and all that follow it must suffice.
    enough = (100 + percent) * (F.least("left_rest", "rest") + 1) >= percent * (F.col("left_size") + F.col("size"))
    return a.join(b, ["word", "size"]).where(enough).select("left_id", "right_id")


def similar_sets(left: DataFrame, right: DataFrame, percent: int = 80) -> DataFrame:
    """``left_id, right_id, similarity`` of all pairs of word sets (``set_id, words``) that share enough words.

    The similarity is the number of common words over the number of words in
    either, and at least ``percent`` per cent.  Ids must be unique per side.
    """
    counts = left.select("set_id", "words").union(right.select("set_id", "words")).distinct()
    counts = counts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_sets"))
    a, b = materialize(_ranked(left, counts)), materialize(_ranked(right, counts))
    pairs = _short_pairs(a, b, percent).union(_long_pairs(a, b, percent)).distinct()
    common = F.size(F.array_intersect("left_words", "right_words"))
    union = F.size("left_words") + F.size("right_words") - common
    return (
        pairs.join(left.select(F.col("set_id").alias("left_id"), F.col("words").alias("left_words")), "left_id")
        .join(right.select(F.col("set_id").alias("right_id"), F.col("words").alias("right_words")), "right_id")
        .where(100 * common >= percent * union)
        .select("left_id", "right_id", (common / union).alias("similarity"))
    )


def match_uncoded_offers(offers: DataFrame, percent: int = 80) -> DataFrame:
    """``description, item_key, similarity, n_offers``: the best matching items of every description without a code.

    An item is as similar as the closest description of its offers.  Items that
    share the highest similarity all appear; descriptions that reach
    ``percent`` per cent with none do not.  ``n_offers`` counts the offers without
    a code that have exactly this description.
    """
    # Few descriptions are left of many offers, so the offers are worked out once.
    described = materialize(
        _with_sets(offers.groupBy("item_key", "description").agg(F.count(F.lit(1)).alias("n_offers")))
    )
    uncoded = described.where("item_key = ''").drop("item_key")
    coded = described.where("item_key <> ''")
    sets = lambda rows: rows.select("set_id", "words").distinct()
    # Nothing is closer than the same words: only sets without such a match are compared.
    same = sets(uncoded).join(sets(coded).select("set_id"), "set_id", "left_semi")
    others = sets(uncoded).join(sets(coded).select("set_id"), "set_id", "left_anti")
    pairs = materialize(similar_sets(others, sets(coded), percent)).union(
        same.select("set_id", "set_id", F.lit(1.0))
    )
    best = pairs.groupBy("left_id").agg(F.max("similarity").alias("similarity"))
    keys = coded.select(F.col("set_id").alias("right_id"), "item_key").distinct()
    matches = pairs.join(best, ["left_id", "similarity"]).join(keys, "right_id")
    matches = matches.select(F.col("left_id").alias("set_id"), "item_key", "similarity").distinct()
    return uncoded.join(matches, "set_id").select("description", "item_key", "similarity", "n_offers")
