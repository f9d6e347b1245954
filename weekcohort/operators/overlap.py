"""Which brands share the most customers.

Two brands share at most as many customers as the smaller one has. So the pairs
of a few large brands are counted first; what the last of the top pairs shares
there is a bar, and only brands with at least that many customers can be in a
better pair. Pairs are counted exactly among these, and all others are left out
uncounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Large brands whose pairs set the bar.
FIRST_BRANDS = 40


def _shared_customers(members: DataFrame) -> DataFrame:
    """``brand_a, brand_b, shared_customers`` for pairs in code-point order that share any.

    Counts are summed before the shuffle, and Spark splits the rows of a
    customer with very many brands over several tasks.
    """
    a = members.select("passenger_id", F.col("business_name").alias("brand_a"))
    b = members.select("passenger_id", F.col("business_name").alias("brand_b"))
    return a.join(b, "passenger_id").where("brand_a < brand_b").groupBy("brand_a", "brand_b").agg(F.count("*").alias("shared_customers"))


def top_brand_pairs(members: DataFrame, pairs: int = 100, first_brands: int = FIRST_BRANDS) -> DataFrame:
    """``rank, brand_a, brand_b, shared_customers`` of the pairs that share the most customers; ties by name.

    ``members`` has ``passenger_id`` and ``business_name``, repeats allowed; rows with a null are left out.
    Pairs without a shared customer are never listed.
    """
    known = F.col("passenger_id").isNotNull() & F.col("business_name").isNotNull()
    members = members.where(known).select("passenger_id", "business_name").distinct().checkpoint()
    sizes = members.groupBy("business_name").agg(F.count("*").alias("customers")).checkpoint()
    order = [F.desc("shared_customers"), F.col("brand_a"), F.col("brand_b")]

    def top(of: DataFrame) -> DataFrame:
        return _shared_customers(members.join(of.select("business_name"), "business_name", "left_semi")).orderBy(*order).limit(pairs)

    largest = sizes.orderBy(F.desc("customers"), "business_name").limit(first_brands)
    found = top(largest).agg(F.count("*").alias("pairs"), F.min("shared_customers").alias("bar")).first()
    bar = found.bar if found.pairs == pairs else 1
    best = top(sizes.where(F.col("customers") >= bar))
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "brand_a", "brand_b", "shared_customers")
