"""Texts with like vocabularies: for each work the other work nearest to it by its words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.session import stored

MARGIN = 2e-6  # more than rounding to six decimals can hide


def similar_works(counts: DataFrame) -> DataFrame:
    """Each work's most similar other work: ``work_id``, ``similar_work_id``, ``similarity``.

    ``counts`` holds the occurrences (``count``) of each ``word`` in each ``work_id``. A word weighs
    more the fewer works hold it; similarity is the cosine of two works' weights, rounded to six
    decimals, ties going to the smallest id. A lone work has no row.

    Works are not compared pair by pair. Two works known to share words give each work a similarity
    that its best match must reach. Common words that could not lift a pair to it on their own are
    left out of the search, and looked up only for the pairs that the rarer words find.
    """
    works = counts.select("work_id").distinct()
    n_works = works.count()
    first = [r.work_id for r in works.orderBy("work_id").limit(2).collect()]
    if n_works < 2:
        return works.where("false").select("work_id", F.col("work_id").alias("similar_work_id"), F.lit(0.0).alias("similarity"))
    units = stored(_unit_weights(counts, n_works), "work-weights")
    limits = stored(_limits(units), "work-limits")
    words = units.join(limits, "work_id")
    others = units.select("word", F.col("work_id").alias("other"), F.col("weight").alias("other_weight"))
    product = F.sum(F.col("weight") * F.col("other_weight"))
    near = stored(
        words.where("level < common_from").join(others, "word").where("work_id != other")
        .groupBy("work_id", "other", "bound", "common_length").agg(product.alias("rare"))
        .where(F.col("rare") + F.col("common_length") >= F.col("bound") - MARGIN).select("work_id", "other", "rare"),
        "similar-works")
    common = (near.join(words.where("level >= common_from"), "work_id").join(others, ["other", "word"])
              .groupBy("work_id", "other").agg(product.alias("common")))
    similarity = F.round(F.col("rare") + F.coalesce("common", F.lit(0.0)), 6)
    best = (near.join(common, ["work_id", "other"], "left").select("work_id", "other", similarity.alias("similarity"))
            .where("similarity > 0").groupBy("work_id").agg(F.max(F.struct("similarity", (-F.col("other")).alias("lowest"))).alias("best")))
    unlike = F.when(F.col("work_id") == first[0], first[1]).otherwise(first[0])
    return works.join(best, "work_id", "left").select(
        "work_id", F.coalesce(-F.col("best.lowest"), unlike).cast("bigint").alias("similar_work_id"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"))


def _unit_weights(counts: DataFrame, n_works: int) -> DataFrame:
    """``weight`` of each word in each work, scaled to a length of one, and how common the word is (``level``)."""
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") < n_works)
    weighted = counts.join(holders, "word").select(
        "work_id", "word", F.floor(F.log2("holders")).cast("int").alias("level"),
        (F.col("count") * F.log(F.lit(n_works) / F.col("holders"))).alias("weight"))
    lengths = weighted.groupBy("work_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, "work_id").select("work_id", "word", "level", (F.col("weight") / F.col("length")).alias("weight"))


def _limits(units: DataFrame) -> DataFrame:
    """Per work a similarity that some other work reaches (``bound``), and the level from which on words
    are too common to reach it alone (``common_from``), with their joint length (``common_length``)."""
    ends = units.groupBy("word").agg(
        F.max_by("work_id", "weight").alias("most"), F.max("weight").alias("most_weight"),
        F.min_by("work_id", "weight").alias("least"), F.min("weight").alias("least_weight"))
    own = F.col("most") == F.col("work_id")
    shared = units.join(ends, "word").select(
        "work_id", F.when(own, F.col("least")).otherwise(F.col("most")).alias("other"),
        (F.col("weight") * F.when(own, F.col("least_weight")).otherwise(F.col("most_weight"))).alias("product"))
    bounds = (shared.groupBy("work_id", "other").agg(F.sum("product").alias("product"))
              .groupBy("work_id").agg(F.max(F.when(F.col("work_id") != F.col("other"), F.col("product")).otherwise(0.0)).alias("bound")))
    commonest_first = Window.partitionBy("work_id").orderBy(F.desc("level"))  # one row for each power of two
    levels = (units.groupBy("work_id", "level").agg(F.sum(F.col("weight") * F.col("weight")).alias("square"))
              .withColumn("length", F.sqrt(F.sum("square").over(commonest_first))))
    skipped = F.col("length") < F.col("bound") - MARGIN
    return levels.join(bounds, "work_id").groupBy("work_id", "bound").agg(
        F.coalesce(F.min(F.when(skipped, F.col("level"))), F.lit(64)).alias("common_from"),
        F.coalesce(F.max(F.when(skipped, F.col("length"))), F.lit(0.0)).alias("common_length"))
