"""Kit analytics: typical components and root kit resolution for nested kits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct, when

from quayside.distributed.graphs import resolve_terminal_nodes
from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize, run_concurrently
from quayside.distributed.sizing import ensure_size_stats
from quayside.functions.text import match_key


def find_typical_components(lines: DataFrame) -> DataFrame:
    """Find articles in at least half of a kit code's instances, with their modal line count."""
    contents = (
        lines.filter("code_kit IS NOT NULL")
        .groupBy(
            match_key("code_kit").alias("kit_code"),
            match_key("kit_no_serie_lot").alias("kit_serial"),
            match_key("fcl_art_code").alias("component_code"),
        )
        .agg(count("*").alias("n_lines"))
        .filter("kit_code <> '' AND kit_serial <> '' AND component_code <> ''")
    )
    contents = materialize(contents)
    instance_counts = contents.groupBy("kit_code").agg(
        count_distinct("kit_serial").alias("n_instances")
    )
    components = (
        contents.groupBy("kit_code", "component_code", "n_lines")
        .agg(count("*").alias("n_kits"))
        .groupBy("kit_code", "component_code")
        .agg(
            F.sum("n_kits").alias("n_with_component"),
            expr("min(struct(-n_kits, n_lines)).n_lines AS lines_per_kit"),
        )
    )
    component_stats = lookup_join(
        components,
        ensure_size_stats(instance_counts),
        ["kit_code"],
        "inner",
        ["component_code"],
    )
    return component_stats.filter("2 * n_with_component >= n_instances")


def propose_breakdown(kits: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per typical component for each kit awaiting a breakdown."""
    pending_kits = kits.withColumn("kit_code", match_key("article_code"))
    return lookup_join(
        pending_kits, materialize(find_typical_components(lines)), ["kit_code"], "inner"
    ).select(
        "line_id",
        "component_code",
        "kit_code",
        "n_instances",
        "n_with_component",
        "lines_per_kit",
    )


def resolve_root_kits(lines: DataFrame) -> DataFrame:
    """Resolve each packed line to its outermost kit within the same batch.

    A kit is nested if its own line (the first with its code and serial) is packed in a kit.
    Cycles are flagged with ``in_cycle``. The traversal runs on kits only, and the result is
    joined back to the much larger set of item lines.
    """
    keyed_lines = lines.select(
        "batch_id",
        "line_id",
        _kit_key("fcl_art_code", "pcl_no_serie_lot").alias("item"),
        _kit_key("code_kit", "kit_no_serie_lot").alias("kit"),
    )
    references = keyed_lines.selectExpr(
        "stack(2, item, line_id, kit, NULL) AS (kit, line_id)"
    )
    kit_nodes = (
        references.filter("kit IS NOT NULL")
        .groupBy("kit")
        .agg(
            F.min("line_id").alias("own_line"),
            expr("bool_or(line_id IS NULL) AS holds_items"),
        )
        .filter("holds_items")
    )
    packed_lines, kits = run_concurrently(
        lines.sparkSession,
        lambda: materialize(keyed_lines.filter("kit IS NOT NULL").drop("item")),
        lambda: materialize(kit_nodes.drop("holds_items")),
    )
    edges = kits.selectExpr("kit AS node", "kit.batch_id", "own_line AS line_id").join(
        packed_lines.withColumnRenamed("kit", "target"), ["batch_id", "line_id"]
    )
    kit_roots = kits.join(
        resolve_terminal_nodes(edges), expr("kit = node"), "left"
    ).selectExpr(
        "kit",
        "IF(node IS NULL, kit, end) AS outer",
        "int(IF(node IS NULL, 0, hops) + 1) AS depth",
    )
    resolved = lookup_join(
        kit_roots, kits.toDF("outer", "outer_line_id"), ["outer"], "left", ["kit"]
    )
    return lookup_join(
        packed_lines, materialize(resolved), ["kit"], "inner"
    ).selectExpr(
        "line_id",
        "batch_id",
        "outer.code AS outer_kit_code",
        "outer.serial AS outer_kit_serial",
        "outer_line_id",
        "depth",
        "depth IS NULL AS in_cycle",
    )


def _kit_key(code_col: str, serial_col: str) -> Column:
    """Build a kit's composite key, which is null if the code or serial is missing."""
    code = match_key(code_col)
    serial = match_key(serial_col)
    key = struct("batch_id", code.alias("code"), serial.alias("serial"))
    return when((code != "") & (serial != ""), key)
