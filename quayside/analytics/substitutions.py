"""Data quality checks for the manually maintained substitution list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from quayside.distributed.graphs import connected_groups, resolve_terminal_nodes
from quayside.distributed.joins import join_group_aggregates
from quayside.distributed.scratch import materialize
from quayside.functions.text import strip
from quayside.operators.articles import mark_in_catalog, substitution_entries


def audit_substitutions(
    substitutions: DataFrame, catalog_codes: DataFrame, accepted_lines: DataFrame
) -> DataFrame:
    """Report override counts, catalog membership and usage for each active substitution."""
    entries = (
        substitution_entries(substitutions)
        .groupBy("article", "target")
        .agg(F.max("row_no").alias("row_no"), count("*").alias("n_rows"))
        .groupBy("article")
        .agg(
            max_by("target", "row_no").alias("target"),
            F.max("row_no").alias("row_no"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_targets"),
        )
    )
    for code_col, flag_col in (
        ("target", "target_in_catalog"),
        ("article", "source_in_catalog"),
    ):
        entries = mark_in_catalog(
            entries, catalog_codes, col(code_col), flag_col, spread_by=["article"]
        )
    usage = accepted_lines.groupBy(strip("fcl_art_code").alias("article")).agg(
        count("*").alias("n_lines")
    )
    return entries.join(usage, "article", "left").fillna({"n_lines": 0})


def resolve_substitution_chains(
    mapping: DataFrame, catalog_codes: DataFrame
) -> DataFrame:
    """Resolve each substitution chain to its final code. The import applies only the first hop.

    A chain ends at a code that is unmapped or maps to itself; otherwise its status is 'cycle'.
    """
    edges = mapping.filter("article <> target").withColumnRenamed("article", "node")
    terminals = resolve_terminal_nodes(edges).withColumnRenamed("node", "article")
    resolved = mapping.join(terminals, "article", "left").selectExpr(
        "article",
        "target AS first_target",
        "IF(article = target, article, end) AS final_code",
        "int(IF(article = target, 0, hops)) AS n_hops",
    )
    hops = col("n_hops")
    status = when(hops.isNull(), "cycle").when(hops > 1, "chained").otherwise("direct")
    flagged = mark_in_catalog(
        resolved, catalog_codes, col("final_code"), "known", spread_by=["article"]
    )
    return flagged.select(
        *resolved.columns,
        status.alias("status"),
        when(hops.isNotNull(), col("known")).alias("final_in_catalog"),
    )


def find_alias_groups(substitutions: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """Find the connected components over all substitution rows and count their catalog codes.

    A count above one means that the register lists the same article under several codes.
    """
    edges = substitution_entries(substitutions).filter("article <> '' AND target <> ''")
    components = connected_groups(edges.withColumnRenamed("article", "node"))
    members = materialize(
        mark_in_catalog(components, catalog_codes, col("node"), "known", ["node"])
    )
    groups = members.groupBy("root").agg(
        count("*").alias("group_size"), count_if("known").alias("n_in_catalog")
    )
    return join_group_aggregates(
        members, groups, ["root"], "group_size", "inner", ["node"]
    ).selectExpr(
        "node AS article_code", "root AS group_code", "group_size", "n_in_catalog"
    )
