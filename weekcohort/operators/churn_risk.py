"""Churn risk: the chance that a customer stops ordering from a brand.

A customer-brand pair counts as churned once it has been silent for five report
weeks: by the 28-day rule it is "yet to order" in the first four and "Churn Pax"
in the fifth. So a pair that last ordered ``s`` weeks before report week W is
labelled churned within the five weeks after W exactly if it stays silent for
``5 - s`` more. Every past report week in which a pair was active or yet to order
is an example, as soon as its five following weeks are over.

Features describe the pair's ordering up to its last active week: how often, how
much, how regularly and for how long, and how many weeks it has been silent since.
They come from windows over a pair's weekly rows, one for each week at most. A
logistic regression is fitted on the distributed examples; scores are computed
from its coefficients with built-in functions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.functions import dates

PAIR = ["passenger_id", "business_name"]
#: Silent weeks after which a pair is labelled churned, which is also how far ahead is predicted.
HORIZON_WEEKS = 5
LOOKBACK_WEEKS = 8


def pair_states(rollup: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """A row for each pair and report week in which it was active or yet to order, with features and ``churned``.

    Pairs with a null customer or brand are left out. ``churned`` is null while the weeks after the report
    week that decide it are not over by ``last_week``.
    """
    weeks = (
        rollup.where(F.col("passenger_id").isNotNull() & F.col("business_name").isNotNull() & (F.col("week_of") <= F.lit(last_week)))
        .groupBy(*PAIR, "week_of")
        .agg(F.sum("no_of_orders").alias("orders"))
        .withColumn("week_no", F.floor(F.datediff("week_of", F.lit(first_week)) / 7).cast("int"))
    )
    pair = Window.partitionBy(*PAIR).orderBy("week_no")
    recent = pair.rangeBetween(-LOOKBACK_WEEKS, 0)
    last_no = (last_week - first_week).days // 7
    active = weeks.select(
        *PAIR,
        "week_of",
        "week_no",
        F.count("*").over(recent).alias("recent_weeks"),
        F.sum("orders").over(recent).alias("recent_orders"),
        F.row_number().over(pair).alias("all_weeks"),
        (F.col("week_no") - F.first("week_no").over(pair)).alias("age"),
        F.least(F.col("week_no") - F.lag("week_no").over(pair), F.lit(12)).alias("gap"),
        F.lead("week_no").over(pair).alias("next_no"),
    )
    most_silent = F.least(F.coalesce(F.col("next_no") - 1, F.lit(last_no)) - F.col("week_no"), F.lit(HORIZON_WEEKS - 1))
    states = active.withColumn("silent", F.explode(F.sequence(F.lit(0), most_silent)))
    silent_until = F.coalesce(F.col("next_no") - 1, F.lit(last_no)) - F.col("week_no")
    decided = F.col("week_no") + F.col("silent") + HORIZON_WEEKS <= last_no
    return states.select(
        "*",
        F.date_add("week_of", F.col("silent") * 7).alias("report_week"),
        F.when(decided, (silent_until >= HORIZON_WEEKS).cast("double")).alias("churned"),
    ).where(F.col("report_week") >= F.lit(first_week))


def features() -> dict[str, Column]:
    """What the model sees of a state, by name."""
    silent, steady = F.col("silent"), F.log(F.coalesce("gap", F.lit(12)).cast("double"))
    flags = {f"silent_{s}": (silent == s).cast("double") for s in range(1, HORIZON_WEEKS)}
    return flags | {
        "recent_weeks": F.log1p(F.col("recent_weeks").cast("double")),
        "recent_orders": F.log1p(F.col("recent_orders").cast("double")),
        "all_weeks": F.log1p(F.col("all_weeks").cast("double")),
        "age": F.log1p(F.col("age").cast("double")),
        "gap": steady,
        "only_once": (F.col("all_weeks") == 1).cast("double"),
        "silent_all_weeks": silent * F.log1p(F.col("all_weeks").cast("double")),
        "silent_gap": silent * steady,
    }


@dataclass(frozen=True)
class ChurnModel:
    """Weight of each feature, and the intercept."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, states: DataFrame) -> ChurnModel:
        """Learn from the states whose outcome is known."""
        named = features()
        examples = states.where("churned IS NOT NULL").select("churned", *[c.alias(f"f_{name}") for name, c in named.items()])
        examples = VectorAssembler(inputCols=[f"f_{name}" for name in named], outputCol="features").transform(examples)
        model = LogisticRegression(labelCol="churned", maxIter=100, regParam=1e-4).fit(examples.select("features", "churned"))
        return cls(dict(zip(named, map(float, model.coefficients), strict=True)), float(model.intercept))

    def probability(self) -> Column:
        """The chance that a state ends in churn."""
        score = F.lit(self.intercept)
        for name, value in features().items():
            score = score + F.lit(self.weights[name]) * value
        return 1 / (1 + F.exp(-score))


def churn_risk(rollup: DataFrame, first_week: dt.date, week: dt.date) -> DataFrame:
    """``passenger_id, business_name, churn_probability`` of all pairs active or yet to order in report week ``week``.

    The probability is that of being labelled churned in one of the five report
    weeks after it. Nothing after the week's Sunday is read.
    """
    dates.require_monday(week)
    states = pair_states(rollup, dates.require_monday(first_week), week)
    model = ChurnModel.fit(states.where(F.col("report_week") >= F.lit(dates.add_weeks(first_week, LOOKBACK_WEEKS))))
    return states.where(F.col("report_week") == F.lit(week)).select(*PAIR, model.probability().alias("churn_probability"))


def held_out_report(scores: DataFrame, rollup: DataFrame, first_week: dt.date, week: dt.date) -> DataFrame:
    """How the scores of ``week`` compare with what happened in the five weeks after it, as one row.

    ``pairs, churned_pairs, churned_share, mean_score, area_under_roc``; the area is null if all or no pairs churned.
    """
    outcomes = pair_states(rollup, first_week, dates.add_weeks(week, HORIZON_WEEKS)).where(F.col("report_week") == F.lit(week))
    judged = scores.join(outcomes.select(*PAIR, "churned"), PAIR)
    summary = judged.agg(
        F.count("*").alias("pairs"),
        F.sum("churned").cast("long").alias("churned_pairs"),
        F.avg("churned").alias("churned_share"),
        F.avg("churn_probability").alias("mean_score"),
    )
    counts = summary.first()
    area = None
    if counts.churned_pairs and counts.churned_pairs < counts.pairs:
        area = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="churn_probability").evaluate(judged)
    return summary.withColumn("area_under_roc", F.lit(area).cast("double"))
