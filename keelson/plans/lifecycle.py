"""Customer life cycle: account merges, cohorts, subscription periods, lapse risk, influence and settlement.

Constants ending in ``_SQL`` state the results in plain SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import dates
from keelson.functions.numeric import rounded_ratio
from keelson.operators.clustering import local_clustering
from keelson.operators.components import connected_components
from keelson.operators.influence import page_rank
from keelson.operators.settlement import settle
from keelson.operators.similarity import similar_pairs
from keelson.session import run_dir
from keelson.sources.store import materialize
from keelson.sources.tables import read_table

# ---------------------------------------------------------------- merged accounts


def surviving_ids(customers: DataFrame) -> DataFrame:
    """(customer_id, surviving_id) of every account; accounts that share an email become one.

    Sharing may go through a chain of accounts, and the lowest id of a chain survives. Emails
    compare without case and surrounding white space; NULL and blank ones link nothing.
    """
    email = F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", "")
    held = customers.select("customer_id", email.alias("email")).where("email <> ''").distinct()
    lowest = held.groupBy("email").agg(F.min("customer_id").alias("lowest"))
    chains = connected_components(held.join(lowest, "email"), "customer_id", "lowest")
    ids = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    return ids.join(chains.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("surviving_id"))


def move_to_survivors(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``rows`` with each customer_id replaced by the surviving one; unknown and NULL ids stay."""
    return rows.join(survivors, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("surviving_id", "customer_id")).select(*rows.columns)


def customer_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts merged by shared email, with what the surviving account then holds.

    Writes the old and surviving ids, and orders, payments and subscriptions under the
    surviving ids, to a fresh folder.
    """
    root = run_dir(spark, "customer_account_merge")
    survivors = materialize(surviving_ids(read_table(spark, data_dir, "customers")), f"{root}/surviving_ids")
    orders, payments, subscriptions = (
        materialize(move_to_survivors(read_table(spark, data_dir, name), survivors), f"{root}/{name}")
        for name in ("customer_orders", "payments", "subscriptions"))

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")

    merged = survivors.groupBy(F.col("surviving_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged_ids"))
    held = [orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"), total("order_amount").alias("total_spent")),
            payments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payment_count"), total("amount").alias("total_paid")),
            subscriptions.groupBy("customer_id").agg(F.count_distinct("subscription_id").alias("subscription_count"))]
    for counts in held:
        merged = merged.join(counts, "customer_id", "left")
    return merged.fillna(0)


# ---------------------------------------------------------------- cohorts

def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first order and months since: customers ordering again, their share and revenue.

    Orders are reduced to one row per customer and month before a customer's first month is found.
    """
    orders = read_table(spark, data_dir, "customer_orders").where("customer_id IS NOT NULL")
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("order_amount").alias("revenue"))
    first = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = first.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    sized = active.withColumn("cohort_size", F.max("active_customers").over(Window.partitionBy("cohort")))
    return sized.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "active_customers", "cohort_size",
        rounded_ratio(F.col("active_customers") * 100, F.col("cohort_size"), 2, "decimal(5,2)").alias("retention_percent"),
        "revenue")


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH o AS (SELECT * FROM customer_orders WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS c FROM o GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.c, o.order_date) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS active_customers, s.cohort_size,
       CAST((count(DISTINCT o.customer_id) * 20000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(18,0)) / 100
       AS retention_percent,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM o JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY f.c, 2, s.cohort_size
"""


# ---------------------------------------------------------------- subscriptions

def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's unbroken subscribed periods, with the uncovered days before each.

    Subscriptions that start on one day are reduced to the latest end first, so a customer's
    rows are bounded by the calendar.
    """
    subs = (read_table(spark, data_dir, "subscriptions")
            .where("end_date IS NULL OR end_date >= start_date").distinct())
    starts = subs.groupBy("customer_id", "start_date").agg(
        F.max("end_date").alias("end"), F.max(F.col("end_date").isNull()).alias("endless"), F.count(F.lit(1)).alias("n"))
    by_start = Window.partitionBy("customer_id").orderBy("start_date")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.datediff("start_date", F.max("end").over(before)) - 1
    apart = ~F.coalesce(F.max("endless").over(before), F.lit(False)) & F.coalesce(gap > 0, F.lit(True))
    periods = (starts.withColumns({"gap": gap, "apart": apart})
               .withColumn("period", F.count_if("apart").over(by_start)))
    return periods.groupBy("customer_id", "period").agg(
        F.min("start_date").alias("period_start"),
        F.when(~F.max("endless"), F.max("end")).alias("period_end"),
        F.sum("n").alias("subscription_count"),
        F.max(F.when(F.col("apart"), F.col("gap"))).alias("gap_days")).drop("period")


SUBSCRIPTION_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT customer_id, subscription_id, start_date AS a, coalesce(end_date, DATE '9999-12-31') AS b
           FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
f AS (SELECT DISTINCT customer_id, a FROM s WHERE NOT EXISTS (
      SELECT 1 FROM s p WHERE p.customer_id = s.customer_id AND p.a < s.a AND date_diff('day', p.b, s.a) <= 1)),
p AS (SELECT f.customer_id, f.a, max(s.b) AS b, count(*) AS n FROM f JOIN s ON s.customer_id = f.customer_id AND s.a >= f.a
      AND NOT EXISTS (SELECT 1 FROM f g WHERE g.customer_id = f.customer_id AND g.a > f.a AND g.a <= s.a) GROUP BY 1, 2)
SELECT customer_id, a AS period_start, nullif(b, DATE '9999-12-31') AS period_end, n AS subscription_count,
       CAST(date_diff('day', lag(b) OVER (PARTITION BY customer_id ORDER BY a), a) - 1 AS INTEGER) AS gap_days FROM p
"""


# ---------------------------------------------------------------- lapse risk

HABITS = ["orders", "recent_orders", "days_since"]


def order_habits(orders: DataFrame, cutoff: dt.date, active_months: int = 3) -> DataFrame:
    """Per customer active in the months before ``cutoff``: how often and how lately it ordered."""
    since = dates.add_months(dt.datetime.combine(cutoff, dt.time()), -active_months).date()
    return orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(cutoff))).groupBy("customer_id").agg(
        F.log1p(F.count(F.lit(1))).alias("orders"),
        F.log1p(F.count_if(F.col("order_date") >= F.lit(since))).alias("recent_orders"),
        F.log1p(F.datediff(F.lit(cutoff), F.max("order_date"))).alias("days_since")).where("recent_orders > 0")


def customer_lapse_risk(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 5, 15),
                        learned_months: int = 3) -> DataFrame:
    """Each active customer's probability of not ordering in the month from ``cutoff`` on.

    A logistic regression learns from the ``learned_months`` months before the cutoff who
    ordered again. Where these hold only one outcome or no customers, all get the same estimate.
    """
    orders = read_table(spark, data_dir, "customer_orders").select("customer_id", "order_date").where(
        F.col("order_date") < F.lit(cutoff))

    def outcome(months_ago: int) -> DataFrame:
        start, end = (dates.add_months(dt.datetime.combine(cutoff, dt.time()), -m).date() for m in (months_ago, months_ago - 1))
        back = orders.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))).select(
            "customer_id", F.lit(0.0).alias("lapsed")).distinct()
        return order_habits(orders, start).join(back, "customer_id", "left").fillna(1.0, ["lapsed"])

    past = outcome(1)
    for months_ago in range(2, learned_months + 1):
        past = past.unionByName(outcome(months_ago))
    past = materialize(past, run_dir(spark, "lapse_history"))
    known, lapsed = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("lapsed"), F.lit(0.0))).first()
    if 0 < lapsed < known:
        model = LogisticRegression(featuresCol="habits", labelCol="lapsed").fit(
            VectorAssembler(inputCols=HABITS, outputCol="habits").transform(past))
        odds = F.lit(float(model.intercept))
        for name, weight in zip(HABITS, model.coefficients.toArray().tolist()):
            odds = odds + F.col(name) * weight
        probability = 1 / (1 + F.exp(-odds))
    else:
        probability = F.lit((lapsed + 1) / (known + 2))
    return order_habits(orders, cutoff).select("customer_id", probability.alias("lapse_probability"))


# ---------------------------------------------------------------- influence

def follower_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's influence: followers count for more the more influential they are."""
    return page_rank(read_table(spark, data_dir, "follows"), "user_id", "follower_id").withColumnRenamed("member", "user_id")


# ---------------------------------------------------------------- settlement

def orders_settled_by_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payment covers which order of a customer, oldest first, and what stays open on either side.

    Rows without customer and amounts that are NULL, zero or negative take no part.
    """
    def side(table: str, day: str, number: str, amount: str) -> DataFrame:
        return (read_table(spark, data_dir, table).where(F.col("customer_id").isNotNull() & (F.col(amount) > 0))
                .select(F.col("customer_id").alias("party"), F.col(day).alias("day"), F.col(number).alias("id"),
                        (F.col(amount) * 100).cast("long").alias("amount")))

    settled = settle(side("customer_orders", "order_date", "order_id", "order_amount"),
                     side("payments", "transaction_date", "transaction_id", "amount"))
    return settled.select(F.col("party").alias("customer_id"), F.col("debt_id").alias("order_id"),
                          F.col("credit_id").alias("transaction_id"),
                          (F.col("amount").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("covered_amount"))


ORDERS_SETTLED_BY_PAYMENTS_SQL = """
WITH o AS (SELECT customer_id, order_id, order_amount AS amount,
                  sum(order_amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS stop
           FROM customer_orders WHERE customer_id IS NOT NULL AND order_amount > 0),
p AS (SELECT customer_id, transaction_id, amount,
             sum(amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS stop
      FROM payments WHERE customer_id IS NOT NULL AND amount > 0),
m AS (SELECT customer_id, order_id, transaction_id,
             least(o.stop, p.stop) - greatest(o.stop - o.amount, p.stop - p.amount) AS covered
      FROM o JOIN p USING (customer_id)
      WHERE least(o.stop, p.stop) > greatest(o.stop - o.amount, p.stop - p.amount)),
a AS (SELECT * FROM m
      UNION ALL
      SELECT o.customer_id, order_id, NULL, any_value(o.amount) - coalesce(sum(covered), 0)
      FROM o LEFT JOIN m USING (customer_id, order_id) GROUP BY 1, 2
      UNION ALL
      SELECT p.customer_id, NULL, transaction_id, any_value(p.amount) - coalesce(sum(covered), 0)
      FROM p LEFT JOIN m USING (customer_id, transaction_id) GROUP BY 1, 3)
SELECT customer_id, order_id, transaction_id, CAST(covered AS DECIMAL(10,2)) AS covered_amount FROM a WHERE covered > 0
"""


# ---------------------------------------------------------------- circles of followers

def follower_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely knit each user's circle is: the share of their contacts who are in contact."""
    found = local_clustering(read_table(spark, data_dir, "follows"), "user_id", "follower_id")
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.select(F.col("node").alias("user_id"), F.col("neighbours").alias("contact_count"), "linked_pairs",
                        F.when(pairs > 0, F.col("linked_pairs") / pairs).alias("clustering"))


FOLLOWER_CLUSTERING_SQL = """
WITH e AS (SELECT DISTINCT least(user_id, follower_id) AS a, greatest(user_id, follower_id) AS b FROM follows WHERE user_id <> follower_id),
n AS (SELECT a AS u, b AS v FROM e UNION ALL SELECT b, a FROM e),
k AS (SELECT u, count(*) AS contacts FROM n GROUP BY u),
t AS (SELECT x.u, count(*) AS linked FROM n x JOIN n y ON x.u = y.u AND x.v < y.v JOIN e ON e.a = x.v AND e.b = y.v GROUP BY x.u)
SELECT u AS user_id, contacts AS contact_count, coalesce(linked, 0) AS linked_pairs,
       coalesce(linked, 0) / nullif(contacts * (contacts - 1) / 2, 0) AS clustering FROM k LEFT JOIN t USING (u)
"""


# ---------------------------------------------------------------- similar names

def customer_name_matches(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """Pairs of customer names at most two edits apart, and names that several accounts hold.

    Names compare in lower case without surrounding white space; blank ones are left out.
    """
    name = F.regexp_replace(F.lower("customer_name"), r"(?U)^\s+|\s+$", "")
    held = materialize(
        read_table(spark, data_dir, "customers").select(name.alias("name"), "customer_id").where("name <> ''")
        .groupBy("name").agg(F.count_distinct("customer_id").alias("accounts")), run_dir(spark, "customer_names"))
    pairs = similar_pairs(held, "name", most)
    found = (pairs.join(held.toDF("a", "accounts_a").hint("merge"), "a").join(held.toDF("b", "accounts_b").hint("merge"), "b")
             .select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "accounts_a", "accounts_b"))
    same = held.where("accounts > 1").select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("distance"),
                                             F.col("accounts").alias("accounts_a"), F.col("accounts").alias("accounts_b"))
    return found.unionByName(same)
