"""Entry points: one function per report or build step, each taking a Spark
session and the folder holding the seven raw extracts.

Reports on the warehouse first make sure the warehouse for that folder is
loaded (a published load of the same input files is reused), then query the
written tables.  Reports on the extracts read them directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketstar.operators.keys import surrogate_keys as _surrogate_keys
from marketstar.plans import analytics as A
from marketstar.plans import audits as U
from marketstar.plans import changes as CH
from marketstar.plans import deliveries as D
from marketstar.plans import fact as FT
from marketstar.plans import marts as MT
from marketstar.plans import models as M
from marketstar.plans import order_paired as OP
from marketstar.plans import questions as Q
from marketstar.plans import refresh as RF
from marketstar.plans import report as RP
from marketstar.plans import sales as SA
from marketstar.plans import warehouse as WH
from marketstar.sources import extracts as X
from marketstar.sources.store import WarehouseStore
from marketstar.streaming import fact as SF
from marketstar.streaming import reports as SR


def _w(spark: SparkSession, source: str) -> WH.Warehouse:
    return WH.ensure_warehouse(spark, source)


def _ex(spark: SparkSession, source: str) -> X.Extracts:
    return X.Extracts(spark, source)


# -- staging ------------------------------------------------------------------

def stage_orders(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders, declared types, milestones parsed leniently."""
    return X.stage_orders(spark, source)


def stage_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Raw order lines, declared types, pickup limit parsed leniently."""
    return X.stage_order_lines(spark, source)


def stage_users(spark: SparkSession, source: str) -> DataFrame:
    """Raw buyer accounts with declared types."""
    return X.stage_users(spark, source)


def stage_payments(spark: SparkSession, source: str) -> DataFrame:
    """Raw payments with declared types."""
    return X.stage_payments(spark, source)


def stage_feedback(spark: SparkSession, source: str) -> DataFrame:
    """Raw feedback forms, timestamps parsed strictly (bad text fails)."""
    return X.stage_feedback(spark, source)


def stage_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Raw sellers with declared types."""
    return X.stage_sellers(spark, source)


def stage_products(spark: SparkSession, source: str) -> DataFrame:
    """Raw products with declared types."""
    return X.stage_products(spark, source)


# -- warehouse build ----------------------------------------------------------

def surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Dense, repeatable keys ``sk`` over the seller extract."""
    return _surrogate_keys(X.stage_sellers(spark, source), "sk")


def dim_feedback(spark: SparkSession, source: str) -> DataFrame:
    """The feedback dimension, built from its own extracts."""
    return WH.build_dimension(spark, _ex(spark, source), "dim_feedback")


def dim_seller(spark: SparkSession, source: str) -> DataFrame:
    """The seller dimension, built from its own extracts."""
    return WH.build_dimension(spark, _ex(spark, source), "dim_seller")


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """The product dimension, built from its own extracts."""
    return WH.build_dimension(spark, _ex(spark, source), "dim_product")


def dim_order_payment(spark: SparkSession, source: str) -> DataFrame:
    """The order dimension (order x buyer address x payment), built from its own extracts."""
    return WH.build_dimension(spark, _ex(spark, source), "dim_order_payment")


def feedback_keys(spark: SparkSession, source: str) -> DataFrame:
    """Feedback keys and date keys per order with feedback."""
    ex = _ex(spark, source)
    return FT.feedback_keys(ex.feedback, WH.build_dimension(spark, ex, "dim_feedback"))


def milestone_keys(spark: SparkSession, source: str) -> DataFrame:
    """Date and time keys of each order line's six milestones."""
    ex = _ex(spark, source)
    return FT.milestone_keys(ex.lines, ex.orders)


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """The item-paired order fact as loaded."""
    return _w(spark, source).fact_orders


def fact_orders_order_paired(spark: SparkSession, source: str) -> DataFrame:
    """The order fact with order pairing: every item of an order with every
    product, seller and milestone tuple of that order."""
    w, ex = _w(spark, source), _ex(spark, source)
    return FT.fact_orders(ex.orders, ex.lines, ex.feedback, w.dim_feedback, w.dim_seller, w.dim_product,
                          w.dim_order_payment, pairing="order")


def load_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts into the session's warehouse store; rows per table."""
    return WH.load_warehouse(spark, source, WH._store_for(spark, source))


def resume_load(spark: SparkSession, source: str) -> DataFrame:
    """The same load, restartable: a rerun finishes an interrupted run once."""
    return WH.load_warehouse(spark, source, WH._store_for(spark, source))


# -- questions on the warehouse -----------------------------------------------

def peak_season(spark: SparkSession, source: str) -> DataFrame:
    return Q.peak_season(_w(spark, source))


def peak_order_hour(spark: SparkSession, source: str) -> DataFrame:
    return Q.peak_order_hour(_w(spark, source))


def preferred_payment_type(spark: SparkSession, source: str) -> DataFrame:
    return Q.preferred_payment_type(_w(spark, source))


def usual_installments(spark: SparkSession, source: str) -> DataFrame:
    return Q.usual_installments(_w(spark, source))


def avg_approval_gap(spark: SparkSession, source: str) -> DataFrame:
    return Q.avg_approval_gap(_w(spark, source))


def orders_by_state(spark: SparkSession, source: str) -> DataFrame:
    return Q.orders_by_state(_w(spark, source))


def busiest_route(spark: SparkSession, source: str) -> DataFrame:
    return Q.busiest_route(_w(spark, source))


def late_delivery_count(spark: SparkSession, source: str) -> DataFrame:
    return Q.late_delivery_count(_w(spark, source))


def late_feedback_scores(spark: SparkSession, source: str) -> DataFrame:
    return Q.late_feedback_scores(_w(spark, source))


def delivery_delay_by_state(spark: SparkSession, source: str) -> DataFrame:
    return Q.delivery_delay_by_state(_w(spark, source))


def estimate_gap_by_state(spark: SparkSession, source: str) -> DataFrame:
    return Q.estimate_gap_by_state(_w(spark, source))


def season_distribution(spark: SparkSession, source: str) -> DataFrame:
    return Q.season_distribution(_w(spark, source))


def hourly_orders(spark: SparkSession, source: str) -> DataFrame:
    return Q.hourly_orders(_w(spark, source))


def payment_type_share(spark: SparkSession, source: str) -> DataFrame:
    return Q.payment_type_share(_w(spark, source))


def state_distribution(spark: SparkSession, source: str) -> DataFrame:
    return Q.state_distribution(_w(spark, source))


def late_feedback_distinct(spark: SparkSession, source: str) -> DataFrame:
    return Q.late_feedback_distinct(_w(spark, source))


def monthly_orders(spark: SparkSession, source: str) -> DataFrame:
    return Q.monthly_orders(_w(spark, source))


def orders_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    return Q.orders_by_weekday(_w(spark, source))


def late_rate_by_state(spark: SparkSession, source: str) -> DataFrame:
    return Q.late_rate_by_state(_w(spark, source))


def late_orders_by_seller(spark: SparkSession, source: str) -> DataFrame:
    return Q.late_orders_by_seller(_w(spark, source))


def state_route_matrix(spark: SparkSession, source: str) -> DataFrame:
    return Q.state_route_matrix(_w(spark, source))


def installments_distribution(spark: SparkSession, source: str) -> DataFrame:
    return Q.installments_distribution(_w(spark, source))


def approx_orders_by_state(spark: SparkSession, source: str) -> DataFrame:
    return Q.approx_orders_by_state(_w(spark, source))


# -- order-paired counts --------------------------------------------------------

def busiest_route_order_paired(spark: SparkSession, source: str) -> DataFrame:
    return OP.busiest_route_order_paired(_w(spark, source), _ex(spark, source))


def late_delivery_count_order_paired(spark: SparkSession, source: str) -> DataFrame:
    return OP.late_delivery_count_order_paired(_w(spark, source), _ex(spark, source))


def season_distribution_order_paired(spark: SparkSession, source: str) -> DataFrame:
    return OP.season_distribution_order_paired(_w(spark, source), _ex(spark, source))


def payment_type_share_order_paired(spark: SparkSession, source: str) -> DataFrame:
    return OP.payment_type_share_order_paired(_w(spark, source), _ex(spark, source))


# -- audits ---------------------------------------------------------------------

def order_dim_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    return U.order_dim_duplicate_audit(_ex(spark, source))


def fact_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    return U.fact_duplicate_audit(_ex(spark, source), _w(spark, source), "item")


def fact_duplicate_audit_order_paired(spark: SparkSession, source: str) -> DataFrame:
    return U.fact_duplicate_audit(_ex(spark, source), _w(spark, source), "order")


def primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    return U.primary_key_check(_w(spark, source))


def foreign_key_check(spark: SparkSession, source: str) -> DataFrame:
    return U.foreign_key_check(_w(spark, source))


def natural_key_audit(spark: SparkSession, source: str) -> DataFrame:
    return U.natural_key_audit(_w(spark, source))


def table_preview(spark: SparkSession, source: str) -> DataFrame:
    return U.table_preview(_w(spark, source), "fact_orders", 5)


def timestamp_parse_audit(spark: SparkSession, source: str) -> DataFrame:
    return U.timestamp_parse_audit(_ex(spark, source))


def milestone_order_audit(spark: SparkSession, source: str) -> DataFrame:
    return U.milestone_order_audit(_ex(spark, source))


def source_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    return U.source_duplicate_audit(_ex(spark, source))


def orphan_source_rows(spark: SparkSession, source: str) -> DataFrame:
    return U.orphan_source_rows(_ex(spark, source))


# -- reports on the extracts ----------------------------------------------------

def category_sales(spark: SparkSession, source: str) -> DataFrame:
    return A.category_sales(_ex(spark, source))


def payment_value_by_type(spark: SparkSession, source: str) -> DataFrame:
    return A.payment_value_by_type(_ex(spark, source))


def feedback_score_distribution(spark: SparkSession, source: str) -> DataFrame:
    return A.feedback_score_distribution(_ex(spark, source))


def score_by_lateness(spark: SparkSession, source: str) -> DataFrame:
    return A.score_by_lateness(_ex(spark, source))


def top_sellers_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    return A.top_sellers_by_revenue(_ex(spark, source))


def customer_summary(spark: SparkSession, source: str) -> DataFrame:
    return A.customer_summary(_ex(spark, source))


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return A.seller_scorecard(_ex(spark, source))


def category_by_state(spark: SparkSession, source: str) -> DataFrame:
    return A.category_by_state(_ex(spark, source))


def order_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return A.order_status_counts(_ex(spark, source))


def pickup_limit_breaches(spark: SparkSession, source: str) -> DataFrame:
    return A.pickup_limit_breaches(_ex(spark, source))


def repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    return A.repeat_buyers(_ex(spark, source))


def feedback_response_days(spark: SparkSession, source: str) -> DataFrame:
    return A.feedback_response_days(_ex(spark, source))


def split_payment_orders(spark: SparkSession, source: str) -> DataFrame:
    return A.split_payment_orders(_ex(spark, source))


def approval_duration(spark: SparkSession, source: str) -> DataFrame:
    return A.approval_duration(_ex(spark, source))


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return A.payment_reconciliation(_ex(spark, source))


def user_address_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return A.user_address_conflicts(_ex(spark, source))


def approx_delivery_days_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return A.approx_delivery_days_quantiles(_ex(spark, source))


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    return A.approx_top_products(_ex(spark, source))


# -- streaming ------------------------------------------------------------------

def streaming_hourly_orders(spark: SparkSession, source: str) -> DataFrame:
    return SR.streaming_hourly_orders(spark, source)


def streaming_late_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return SR.streaming_late_deliveries(spark, source)


def streaming_payment_totals(spark: SparkSession, source: str) -> DataFrame:
    return SR.streaming_payment_totals(spark, source)


# -- learned reports ----------------------------------------------------------------

def customer_value_clusters(spark: SparkSession, source: str) -> DataFrame:
    return M.customer_value_clusters(_ex(spark, source))


def low_score_risk(spark: SparkSession, source: str) -> DataFrame:
    return M.low_score_risk(_ex(spark, source))


def delivery_days_forecast(spark: SparkSession, source: str) -> DataFrame:
    return M.delivery_days_forecast(_ex(spark, source))


def streaming_fact_append(spark: SparkSession, source: str) -> DataFrame:
    return SF.streaming_fact_append(spark, source)


# -- building blocks as reports ------------------------------------------------------

def late_filter(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows delivered after the estimated day (the rows late reports count)."""
    return _w(spark, source).fact_orders.filter(Q.late())


def star_join(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows with their seller and order-dimension rows (the star join behind routes)."""
    w = _w(spark, source)
    joined = Q.orders_joined(w).join(w.dim_seller, w.fact_orders.seller_fk == w.dim_seller.seller_id_sk, "inner")
    return joined.select("factid", "order_id", "seller_id", "seller_city", "seller_state", "customer_id",
                         "customer_city", "customer_state")


def key_map_scan(spark: SparkSession, source: str) -> DataFrame:
    """(natural key, surrogate key) pairs of the product dimension, as key lookups read them."""
    return _w(spark, source).dim_product.select("product_id", "product_id_sk")


def table_scan(spark: SparkSession, source: str) -> DataFrame:
    """A whole warehouse table read from the store (the order dimension)."""
    return _w(spark, source).dim_order_payment


def freight_share_by_route(spark: SparkSession, source: str) -> DataFrame:
    return A.freight_share_by_route(_ex(spark, source))


def repeat_purchase_interval(spark: SparkSession, source: str) -> DataFrame:
    return A.repeat_purchase_interval(_ex(spark, source))


def seller_handover_days(spark: SparkSession, source: str) -> DataFrame:
    return A.seller_handover_days(_ex(spark, source))


def category_late_share(spark: SparkSession, source: str) -> DataFrame:
    return A.category_late_share(_ex(spark, source))


def order_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return A.order_cohort_retention(_ex(spark, source))


# -- later extracts --------------------------------------------------------------------

#: Days on which the two extracts of a folder were taken.
EARLIER_DAY, LATER_DAY = "2018-07-01", "2020-11-01"


def _earlier(spark: SparkSession, source: str) -> X.Extracts:
    return X.Extracts(spark, source, tables=X.EARLIER_TABLES)


def _store_of_earlier(spark: SparkSession, source: str) -> str:
    """A new store with the warehouse of the folder's earlier extract."""
    store = f"{WH._store_for(spark, source)}/{uuid.uuid4().hex}"
    WH._load(spark, WarehouseStore(spark, store), _earlier(spark, source))
    return store


def refresh_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the earlier extract, then bring the warehouse up to date with the later one."""
    return RF.refresh_load(spark, _earlier(spark, source), _ex(spark, source), _store_of_earlier(spark, source))


def business_report(spark: SparkSession, source: str) -> DataFrame:
    """All questions on the warehouse of the earlier extract after the later one was appended."""
    store = _store_of_earlier(spark, source)
    WH.append_load(spark, source, store)
    return RP.business_report(WH.Warehouse.from_store(WarehouseStore(spark, store)))


def quarantine_load(spark: SparkSession, source: str) -> DataFrame:
    return RF.quarantine_load(spark, source, f"{WH._store_for(spark, source)}/accepted")


# -- marts -----------------------------------------------------------------------------

def bought_together(spark: SparkSession, source: str) -> DataFrame:
    return MT.bought_together(_ex(spark, source))


def order_backlog(spark: SparkSession, source: str) -> DataFrame:
    return MT.order_backlog(_ex(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    return MT.sales_cube(_ex(spark, source))


def address_history(spark: SparkSession, source: str) -> DataFrame:
    return MT.address_history(_earlier(spark, source), _ex(spark, source), EARLIER_DAY, LATER_DAY)


def city_directory(spark: SparkSession, source: str) -> DataFrame:
    return MT.city_directory(_ex(spark, source))


def order_mart(spark: SparkSession, source: str) -> DataFrame:
    return MT.order_mart(_ex(spark, source))


# -- deliveries, changes and planning ------------------------------------------------------

def delivery_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return D.delivery_reconciliation(_ex(spark, source))


def delivery_promise(spark: SparkSession, source: str) -> DataFrame:
    return D.delivery_promise(_ex(spark, source))


def extract_changes(spark: SparkSession, source: str) -> DataFrame:
    return CH.extract_changes(_earlier(spark, source), _ex(spark, source))


def payment_allocation(spark: SparkSession, source: str) -> DataFrame:
    return SA.payment_allocation(_ex(spark, source))


def sales_forecast(spark: SparkSession, source: str) -> DataFrame:
    return SA.sales_forecast(_ex(spark, source))
