"""Whether promoted customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["passenger_id", "business_name"]


def promotion_effect(labels: DataFrame, rollup: DataFrame, weeks_after: int = 4) -> DataFrame:
    """Per brand, lifecycle label and whether the week's orders were promoted, how many customers reorder.

    ``labels`` has ``passenger_id, business_name, week_of, pax_label`` of the
    weeks to judge; ``rollup`` these weeks and the ``weeks_after`` following
    each. A pair counts once for each week. What it orders afterwards comes from
    a window over its own weeks, so the rollup isn't copied for each week that
    looks at it. Pairs with a null customer or brand are left out.
    """
    weeks = rollup.dropna(subset=PAIR).groupBy(*PAIR, "week_of").agg(F.sum("promo_expense_usd").alias("promo"), F.sum("gmv_usd").alias("gmv"))
    later = Window.partitionBy(*PAIR).orderBy(F.unix_date("week_of")).rangeBetween(1, 7 * weeks_after)
    followed = weeks.select(*PAIR, "week_of", "promo", F.count("*").over(later).alias("later_weeks"), F.sum("gmv").over(later).alias("later_gmv"))
    judged = labels.select(*PAIR, "week_of", "pax_label").join(followed, [*PAIR, "week_of"])
    with_promo = F.coalesce(F.col("promo") > 0, F.lit(False)).alias("with_promo")
    reordered = F.count_if(F.col("later_weeks") > 0)
    return judged.groupBy("business_name", "pax_label", with_promo).agg(
        F.count("*").alias("pairs"),
        reordered.alias("reordered_pairs"),
        (reordered / F.count("*")).alias("reorder_rate"),
        F.sum("promo").alias("promo_expense_usd"),
        F.sum("later_gmv").alias("later_gmv_usd"),
    )
