"""All business questions answered on a warehouse as it stands, and the profile of
extracts before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.plans import questions as Q
from marketstar.plans.warehouse import Warehouse
from marketstar.sources.extracts import Extracts
from marketstar.sources.schemas import EXTRACTS

#: Each question with the columns that name a row of its answer; one more column holds the answer.
QUESTIONS = {
    Q.peak_season: ["season"],
    Q.peak_order_hour: ["order_hour"],
    Q.preferred_payment_type: ["payment_type"],
    Q.usual_installments: ["payment_installments"],
    Q.avg_approval_gap: [],
    Q.orders_by_state: ["customer_state"],
    Q.busiest_route: ["seller_city", "customer_city"],
    Q.late_delivery_count: [],
    Q.late_feedback_scores: ["feedback_score"],
    Q.delivery_delay_by_state: ["customer_state"],
    Q.estimate_gap_by_state: ["customer_state"],
}


def business_report(warehouse: Warehouse) -> DataFrame:
    """``question``, ``key_1``, ``key_2`` and ``answer``, a row for each row of each
    answer, all as text.  Reads the warehouse's tables and nothing else."""
    parts = []
    for ask, keys in QUESTIONS.items():
        found = ask(warehouse)
        (answer,) = set(found.columns) - set(keys)
        first, second = ([*(F.col(k).cast("string") for k in keys), *2 * [F.lit(None).cast("string")]])[:2]
        parts.append(found.select(F.lit(ask.__name__).alias("question"), first.alias("key_1"), second.alias("key_2"), F.col(answer).cast("string").alias("answer")))
    return reduce(DataFrame.unionByName, parts)


def profile_extracts(ex: Extracts) -> DataFrame:
    """``rows``, ``missing``, ``distinct_values`` and ``characters`` of every column.

    All values of a table become rows of one aggregation, so every file is read once
    however many columns it has.  ``characters`` is the total length of a text column
    and NULL for other types.
    """
    parts, columns = [], []
    for table in EXTRACTS:
        staged = ex.staged(table)
        columns += [(table, c, kind == "string") for c, kind in staged.dtypes]
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in staged.columns))
        counts = staged.select(F.inline(values)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        parts.append(counts.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
            F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("characters"),
        ).withColumn("table_name", F.lit(table)))
    every = ex.spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    found = every.join(reduce(DataFrame.unionByName, parts), ["table_name", "column_name"], "left").fillna(0)
    return found.select("table_name", "column_name", "rows", "missing", "distinct_values", F.when(F.col("is_text"), F.col("characters")).alias("characters"))
