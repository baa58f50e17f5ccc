"""How likely a product clicked in a web visit is bought in it, learned from earlier visits.

What a visitor did with a product is told by how often the visit's hits clicked
it, looked at its details, put it into the cart or took it out, and by whether
the visit came to the checkout. Hits count once, also in repeated sessions.
Transactions serve to learn only: a visit is scored alike with and without its order.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.clicks import CLICK_ACTION, hit_fields
from basketry.operators.visits import CART_ACTION, REMOVE_ACTION, VISIT

# Each kind of hit, and the number from which on more of them tell nothing new.
SIGNS = {"clicks": (CLICK_ACTION, 4), "details": ("Product Detail", 2), "carts": (CART_ACTION, 2), "removals": (REMOVE_ACTION, 1)}
CHECKOUT_ACTION = "Checkout"
BEHAVIOUR = [*SIGNS, "checkout"]


def clicked_products(sessions: DataFrame) -> DataFrame:
    """One row per visit and clicked product, with the visitor's ``BEHAVIOUR`` as small numbers."""
    checkout = F.coalesce(F.array_contains("hits.event.action", CHECKOUT_ACTION), F.lit(False)).cast("int")
    fields = {"action": "event.action", "products": "products", "hit_number": "hit_number", "hit_time": "hit_time"}
    hits = hit_fields(sessions.withColumn("checkout", checkout), fields, [*VISIT, "checkout"])
    hits = hits.where(F.col("action").isin([action for action, _ in SIGNS.values()]))
    hits = hits.select(*VISIT, "checkout", F.struct("action", "hit_number", "hit_time").alias("hit"), F.explode("products.product_id").alias("product_id"))
    # A set holds no more than the hits of one visit.
    seen = hits.where(F.col("product_id").isNotNull()).groupBy(*VISIT, "product_id").agg(F.collect_set("hit").alias("seen"), F.max("checkout").alias("checkout"))

    def times(action: str, most: int):
        return F.least(F.size(F.filter("seen", lambda hit: hit["action"] == action)), F.lit(most))

    return seen.select(*VISIT, "product_id", "checkout", *(times(*sign).alias(name) for name, sign in SIGNS.items())).where("clicks > 0")


def bought_products(sessions: DataFrame, lines: DataFrame) -> DataFrame:
    """Visits and the products of the orders that they recorded as transactions, each once."""
    orders = hit_fields(sessions, {"transaction_id": "transaction.id"}, VISIT).where(F.col("transaction_id").isNotNull())
    orders = orders.withColumn("order_id", F.expr("try_cast(transaction_id AS BIGINT)")).where(F.col("order_id").cast("string") == F.col("transaction_id"))
    return lines.select("order_id", "product_id").join(orders, "order_id").select(*VISIT, "product_id").distinct()


def _with_features(behaviour: DataFrame) -> DataFrame:
    """Add the vector that the model sees: whether each count reaches 1, 2 and so on, at the checkout and elsewhere."""
    reached = {f"{name}_{n}": (F.col(name) >= n).cast("int") for name, (_, most) in SIGNS.items() for n in range(1, most + 1)}
    at_checkout = {f"{name}_at_checkout": value * F.col("checkout") for name, value in reached.items()}
    columns = reached | at_checkout
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(behaviour.withColumns(columns)).drop(*columns)


def fit(clicked: DataFrame, bought: DataFrame) -> LogisticRegressionModel:
    """Learn from :func:`clicked_products` which of them are among the products ``bought``.

    Products with equal behaviour and outcome become one row with their number
    as its weight. There are at most some hundred such rows however many visits
    there were. Half a bought and half an unbought product without any
    behaviour are added, so that a model exists also for a shop without visits or orders.
    """
    outcome = clicked.join(bought.withColumn("label", F.lit(1.0)), [*VISIT, "product_id"], "left").fillna(0.0, ["label"])
    cases = outcome.groupBy(*BEHAVIOUR, "label").agg(F.count("*").cast("double").alias("weight"))
    nothing = [F.lit(0).alias(name) for name in BEHAVIOUR]
    prior = cases.sparkSession.range(2).select(*nothing, F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    # One task suffices for so few rows, and makes reruns agree to the last digit.
    training = _with_features(cases.unionByName(prior)).coalesce(1).sortWithinPartitions(*BEHAVIOUR, "label")
    return LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=200).fit(training)


def score(clicked: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """The likelihood, from 0 to 1, that each clicked product is bought in its visit."""
    scored = model.transform(_with_features(clicked))
    return scored.select(*VISIT, "product_id", vector_to_array("probability")[1].alias("likelihood"))
