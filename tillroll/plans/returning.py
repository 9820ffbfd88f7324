"""How likely each customer is to buy again soon, learned from earlier periods of the same length."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END
from tillroll.session import saved
from tillroll.sources import tables

HORIZON = 90
#: Earlier periods to learn from: about a year, so that every season is among them.
PERIODS = 4
#: How much better recency must order the latest known period before it is used.
LEAST_GAIN = 0.01


def histories(visits: DataFrame, cuts: list[int], horizon: int) -> DataFrame:
    """What was known of each customer at each cut, and whether they bought within `horizon` days after it."""
    cut = F.explode(F.array(*[F.lit(c).cast("bigint") for c in cuts]))
    seen = visits.select("customer_sk", "date_sk", cut.alias("cut")).where(F.col("date_sk") <= F.col("cut") + horizon)
    before = F.col("date_sk") <= F.col("cut")
    known = seen.groupBy("cut", "customer_sk").agg(
        F.count_if(before).alias("tickets"), F.max(F.when(before, F.col("date_sk"))).alias("latest"),
        F.max(~before).cast("double").alias("returned"))
    return known.where("tickets > 0").select(
        "cut", "customer_sk", "returned", F.log1p("tickets").alias("log_tickets"),
        F.log1p(F.col("cut") - F.col("latest")).alias("log_days_since"))


def _fit(known: DataFrame, features: list[str]) -> PipelineModel:
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            LogisticRegression(labelCol="returned")]).fit(known)


def _both_kinds(known: DataFrame) -> bool:
    return known.agg(F.min("returned") < F.max("returned")).first()[0] is True


def return_probabilities(sales: DataFrame, end: int, horizon: int = HORIZON) -> DataFrame:
    """customer_sk and probability to buy from `end` + 1 to `end` + `horizon`, from rows up to `end` only.

    A logistic regression learns from the periods before `end` how returning depends on the
    number of tickets.  It also looks at the days since the last purchase if that orders the
    customers of the latest known period clearly better.  Where history shows no
    customer returning, or none staying away, all get the same smoothed share.

    Sales are reduced to one row per ticket first, then to one per customer and period.
    """
    bought = sales.where(F.col("ss_customer_sk").isNotNull() & (F.col("ss_sold_date_sk") <= end))
    visits = saved(bought.groupBy(F.col("ss_customer_sk").alias("customer_sk"), "ss_ticket_number")
                   .agg(F.min("ss_sold_date_sk").alias("date_sk")), "visits")
    cuts = [end - n * horizon for n in range(PERIODS + 1)]
    known = saved(histories(visits, cuts, horizon), "customer-histories")
    now, past = known.where(F.col("cut") == end), known.where(F.col("cut") < end)
    if not _both_kinds(past):
        n, returned = past.agg(F.count("*"), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
        return now.select("customer_sk", F.lit((returned + 1) / (n + 2)).alias("probability"))

    features = ["log_tickets"]
    older, latest = past.where(F.col("cut") < cuts[1]), past.where(F.col("cut") == cuts[1])
    if _both_kinds(older) and _both_kinds(latest):
        judge = BinaryClassificationEvaluator(labelCol="returned")
        plain, richer = (judge.evaluate(_fit(older, names).transform(latest))
                         for names in (features, [*features, "log_days_since"]))
        if richer > plain + LEAST_GAIN:
            features.append("log_days_since")
    scored = _fit(past, features).transform(now)
    return scored.select("customer_sk", vector_to_array("probability")[1].alias("probability"))


def predict_returning_customers(spark: SparkSession, tables_dir: str, end: int = DEFAULT_END, horizon: int = HORIZON
                                ) -> DataFrame:
    """Each known customer's chance to buy again within `horizon` days after `end`."""
    return return_probabilities(tables.store_sales(spark, tables_dir), end, horizon)
