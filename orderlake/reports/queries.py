"""Report entry points. The four standard reports read the raw export; the rest read the curated fact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import Dataset
from orderlake.operators.cleaning import current_orders
from orderlake.reports import customers, estimates, products, revenue, standard

REPORT_DATE = date(2024, 4, 1)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw revenue per day, oldest first."""
    return standard.daily_revenue(Dataset(spark, folder).orders())


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by raw revenue."""
    return standard.top_products(Dataset(spark, folder).orders())


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers by raw revenue."""
    return standard.customer_ltv(Dataset(spark, folder).orders())


def region_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw revenue per customer state, highest first."""
    dataset = Dataset(spark, folder)
    return standard.region_performance(dataset.orders(), dataset.dim_customers())


def curated_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue after validating and deduplicating the export and increments."""
    return standard.daily_revenue(
        current_orders(Dataset(spark, folder).pooled_orders())
    )


def daily_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue by status after merging the increments."""
    return revenue.daily_revenue_by_status(
        current_orders(Dataset(spark, folder).pooled_orders())
    )


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per category and month, with monthly share and prior-month revenue."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("product_id", "order_date", "qty", "revenue")
    return revenue.category_monthly_revenue(fact, dataset.dim_products())


def state_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue and rolling totals per state."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("customer_id", "order_date", "revenue")
    return revenue.state_revenue_trend(fact, dataset.dim_customers())


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by state, category and month, with all subtotals."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("customer_id", "product_id", "order_date", "revenue")
    return revenue.revenue_cube(fact, dataset.dim_customers(), dataset.dim_products())


def top_products_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by revenue in each state."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("customer_id", "product_id", "revenue")
    return products.top_products_per_state(fact, dataset.dim_customers())


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) and C (the rest)."""
    return products.product_abc_classes(Dataset(spark, folder).sales())


def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prices paid to the list price for each product."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("product_id", "qty", "unit_price")
    return products.price_realization(fact, dataset.dim_products())


def products_bought_next(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five products most often ordered after each product."""
    return products.products_bought_next(Dataset(spark, folder).sales())


def product_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's PageRank score in the purchase transition graph."""
    return products.product_flow_rank(Dataset(spark, folder).sales())


def customer_rfm(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM) scores."""
    return customers.customer_rfm(Dataset(spark, folder).sales(), report_date)


def customer_running_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's cumulative lifetime value as of each order."""
    return customers.customer_running_value(Dataset(spark, folder).sales())


def cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly activity and value for each sign-up cohort."""
    dataset = Dataset(spark, folder)
    return customers.cohort_value(dataset.sales(), dataset.dim_customers())


def linked_customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined lifetime value of customer IDs that share email addresses."""
    dataset = Dataset(spark, folder)
    return customers.linked_customer_ltv(dataset.sales(), dataset.read("raw_customers"))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily buyer sketches and use them to estimate active customers per day, week and month."""
    dataset = Dataset(spark, folder)
    sketch_table = dataset.new_lake().buyer_sketches
    sketch_table.replace(estimates.daily_buyer_sketches(dataset.sales()))
    return estimates.active_customers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("product_id", "revenue")
    return estimates.order_value_quantiles(fact, dataset.dim_products())
