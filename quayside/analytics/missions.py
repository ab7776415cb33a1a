"""Coverage gaps between the allowlist, the location lists and actual shipments."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    expr,
    posexplode,
    split,
    when,
)

from quayside.functions.text import is_blank
from quayside.operators.locations import classify_locations, is_coordination_transit
from quayside.operators.screening import (
    article_family,
    billed_to_customer,
    is_kit,
    mission_prefix,
)
from quayside.settings import DEFAULTS, Settings


def compute_prefix_coverage(
    lines: DataFrame,
    allowlist: DataFrame,
    location_prefixes: DataFrame,
    stock_locations: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report list membership, line counts and the coverage ``gap`` for each mission prefix.

    ``n_eligible`` counts the lines that pass all rules other than the allowlist, i.e. those that
    would be imported if the prefix were allowed.
    """
    shipped = lines.select(
        mission_prefix().alias("mission_prefix"),
        (~is_kit(article_family()) & billed_to_customer(settings)).alias("eligible"),
    ).filter("mission_prefix <> ''")
    classified = classify_locations(stock_locations, "complete_name")
    transit_sites = classified.filter("location_type = 'Transit In'")
    sources = [
        shipped,
        allowlist.selectExpr("mission_prefix", "true AS allowed"),
        location_prefixes.selectExpr("mission_prefix", "true AS located"),
        transit_sites.selectExpr("mission_code AS mission_prefix", "true AS site"),
    ]
    gap = (
        when(expr("NOT is_allowed AND n_eligible > 0"), "not_allowed")
        .when(expr("is_allowed AND NOT has_location"), "no_location")
        .when(col("n_lines") == 0, "unused")
        .otherwise("none")
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .groupBy("mission_prefix")
        .agg(
            (count("allowed") > 0).alias("is_allowed"),
            (count("located") > 0).alias("has_location"),
            count("eligible").alias("n_lines"),
            count_if("eligible").alias("n_eligible"),
            count("site").alias("n_transit_sites"),
        )
        .filter("is_allowed OR has_location OR n_lines > 0")
        .withColumn("gap", gap)
    )


def build_location_tree(stock_locations: DataFrame) -> DataFrame:
    """Build a hierarchy from location paths, with one row per node and its subtree counts.

    ``n_records`` is 0 for a parent with no record of its own and above 1 for a duplicate path.
    """
    paths = stock_locations.filter(~is_blank("complete_name")).select(
        array_remove(split("complete_name", "/"), "").alias("segments"),
        is_coordination_transit("complete_name").alias("is_transit_in"),
    )
    nodes = (
        paths.select("*", posexplode("segments"))
        .groupBy(
            expr("array_join(slice(segments, 1, pos + 1), '/') AS node_path"),
            expr("pos + 1 AS depth"),
        )
        .agg(
            expr("count_if(pos + 1 = size(segments)) AS n_records"),
            count("*").alias("n_locations"),
            count_if("is_transit_in").alias("n_transit_in"),
        )
    )
    parent_expr = "IF(depth > 1, substring_index(node_path, '/', depth - 1), NULL)"
    count_cols = ("n_records", "n_locations", "n_transit_in", "n_children")
    # Emit an extra row per node to increment its parent's child count, avoiding a self-join.
    with_parents = nodes.selectExpr(
        f"stack(2, node_path, depth, n_records, n_locations, n_transit_in, 0L,"
        f" {parent_expr}, depth - 1, 0L, 0L, 0L, 1L) AS (node_path, depth, {', '.join(count_cols)})"
    )
    return (
        with_parents.filter("depth > 0")
        .groupBy("node_path", "depth")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .selectExpr("node_path", "depth", f"{parent_expr} AS parent_path", *count_cols)
    )
