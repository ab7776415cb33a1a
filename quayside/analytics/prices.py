"""Price analytics: shipment value, price outliers and invoice reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    grouping_id,
    percentile_approx,
    upper,
    when,
)

from quayside.distributed.joins import join_group_aggregates
from quayside.distributed.ordering import with_running_total
from quayside.distributed.scratch import materialize
from quayside.functions.text import strip_to_null
from quayside.functions.values import line_value, sum_amounts, parse_price, ship_month
from quayside.operators.checks import with_asset_key
from quayside.operators.screening import is_accepted
from quayside.operators.template import project_code

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def reconcile_invoices(screened_lines: DataFrame) -> DataFrame:
    """Compare total and imported line counts and values for each invoice.

    An invoice is inconsistent if its number appears in multiple batches or for multiple customers.
    """
    lines = screened_lines.select(
        strip_to_null("fct_no_facture").alias("invoice_number"),
        "batch_id",
        strip_to_null("fct_cli_code_fac").alias("customer"),
        is_accepted().alias("imported"),
        line_value().alias("value"),
    ).filter("invoice_number IS NOT NULL")
    subtotals = lines.groupBy("invoice_number", "batch_id", "customer", "imported").agg(
        *_value_aggregates()
    )
    return (
        subtotals.groupBy("invoice_number")
        .agg(
            F.sum("n").alias("n_lines"),
            expr("sum(IF(imported, n, 0)) AS n_imported"),
            expr("sum(n - n_valued) AS n_unvalued"),
            sum_amounts("value").alias("total_value"),
            sum_amounts(expr("IF(imported, value, NULL)")).alias("imported_value"),
            count_distinct("batch_id").alias("n_batches"),
            count_distinct("customer").alias("n_customers"),
        )
        .withColumn("is_inconsistent", greatest("n_batches", "n_customers") > 1)
    )


def compute_median_prices(priced_lines: DataFrame) -> DataFrame:
    """Compute the exact lower ``median_price`` and price count (``n_priced``) per ``article_key``.

    Uses a cumulative histogram so that no task has to hold all of an article's prices.
    """
    histogram = (
        priced_lines.groupBy("article_key", "price")
        .agg(count("*").alias("n"))
        .withColumn("cents", (col("price") * 100).cast("long"))
    )
    cumulative = with_running_total(
        histogram, ["article_key"], ["cents"], "n", "upto", total="n_priced"
    )
    return cumulative.filter(
        "2 * (upto - n) < n_priced AND n_priced <= 2 * upto"
    ).selectExpr("article_key", "price AS median_price", "n_priced")


def find_price_outliers(
    lines: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below their article's median."""
    priced_lines = materialize(
        with_asset_key(lines).select(
            "line_id",
            "batch_id",
            "article_key",
            parse_price("prix_vente_unit").alias("price"),
        )
    ).filter("article_key <> '' AND price > 0")
    medians = compute_median_prices(priced_lines).filter(col("n_priced") >= min_lines)
    price = col("price")
    median = col("median_price")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_group_aggregates(
            priced_lines, medians, ["article_key"], "n_priced", "inner"
        )
        .select(
            *priced_lines.columns,
            "median_price",
            "n_priced",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def compute_value_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line counts and value by mission, project and month, marking subtotals as 'ALL'."""
    dimensions = ["mission_prefix", "project_code", "ship_month"]
    base_aggregates = (
        lines.withColumn("value", line_value())
        .groupBy(
            "mission_prefix",
            upper(project_code()).alias("project_code"),
            ship_month().alias("ship_month"),
        )
        .agg(*_value_aggregates())
    )
    return (
        base_aggregates.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("rollup_level"),
            F.sum("n").alias("n_lines"),
            F.sum("n_valued").alias("n_valued"),
            sum_amounts("value").alias("total_value"),
        )
        .fillna("ALL", dimensions)
        .select("rollup_level", *dimensions, "n_lines", "n_valued", "total_value")
    )


def compute_price_quantiles(lines: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50, p90 and p99 unit prices per article family."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        lines.withColumn("price", parse_price("prix_vente_unit"))
        .groupBy(upper("family").alias("family"))
        .agg(
            count("price").alias("n_priced"),
            F.min("price").alias("min_price"),
            percentile_approx(
                "price", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("at"),
            F.max("price").alias("max_price"),
        )
        .filter("n_priced > 0")
        .select(
            "family",
            "n_priced",
            "min_price",
            *(col("at")[index].alias(name) for index, name in enumerate(quantiles)),
            "max_price",
        )
    )


def _value_aggregates() -> list[Column]:
    return [
        count("*").alias("n"),
        count("value").alias("n_valued"),
        F.sum("value").alias("value"),
    ]
