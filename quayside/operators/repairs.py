"""Propose repairs for extract records that have more fields than their header.

Extra fields come from remarks typed after the last column or from unquoted semicolons in a cell.
Each record therefore has one repair *candidate* that drops the trailing fields, and one per column
that merges the extra fields back into that column.

The well-formed lines of all extracts give the frequency of each value pattern, or *shape*, per
column, such as '9/9/9' for a date. A wrong candidate shifts values into columns where their shapes
are rare, so the most likely candidate has the highest product of shape counts. Scores sum the bit
lengths of the counts, which keeps them integers that do not depend on summation order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lead,
    length,
    posexplode,
    regexp_replace,
    row_number,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import ensure_size_stats
from quayside.functions.records import split_fields
from quayside.functions.text import null_to_empty, replace_null_markers
from quayside.layout import CELLS, LINE_KEY, header_array_sql
from quayside.sources.extracts import extract_lines, overlong_records

# A shape collapses each regex match to one character and leaves other characters unchanged.
_SHAPE_REPLACEMENTS = {r"\p{L}+": "a", "[0-9]+": "9", "[ ;]+": " "}

_CANDIDATE_KEY = (*LINE_KEY, "joined_at")


def propose_repairs(records: DataFrame) -> DataFrame:
    """Return the top-scoring repair for each overlong record. Ties go to the rightmost candidate.

    Args:
        records: The result of ``sources.extracts.parse_records``.

    Returns:
        Shipment lines that can be screened as usual, with these additional columns:

        * ``n_surplus``: the number of extra fields in the record;
        * ``joined_column``: the column they were merged into, or null if they were dropped;
        * ``margin``: the score difference to the next best candidate, in bits. Zero means a tie
          that needs manual review; null means all candidates produce the same cells.
    """
    candidates = materialize(_generate_repair_candidates(records))
    weights = materialize(shape_weights(extract_lines(records)))
    scores = (
        lookup_join(
            _cell_shapes(candidates, _CANDIDATE_KEY), weights, ["cell", "shape"]
        )
        .groupBy(*_CANDIDATE_KEY)
        .agg(expr("coalesce(sum(weight), 0) AS score"))
    )
    # Each window partition is one record's candidates: at most the header's column count plus one.
    rank_window = Window.partitionBy(*LINE_KEY).orderBy(
        desc("score"), desc("joined_at")
    )
    margin = col("score") - lead("score").over(rank_window)
    return (
        candidates.join(scores, list(_CANDIDATE_KEY))
        .withColumns({"rank": row_number().over(rank_window), "margin": margin})
        .filter("rank = 1")
        .select(*LINE_KEY, "n_surplus", "joined_column", "margin", *CELLS)
    )


def shape_weights(lines: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``cell`` and ``shape`` as the bit length of its line count."""
    grouped = _cell_shapes(lines, ()).groupBy("cell", "shape")
    return grouped.agg(length(F.bin(count("*"))).alias("weight"))


def _cell_shapes(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode lines into one row per cell with its shape. Null values get an empty shape."""
    shape = null_to_empty("value")
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        shape = regexp_replace(shape, pattern, replacement)
    cells = lines.select(*id_cols, posexplode(array(*CELLS)).alias("cell", "value"))
    return cells.select(*id_cols, "cell", shape.alias("shape"))


def _generate_repair_candidates(records: DataFrame) -> DataFrame:
    """Generate the distinct repair candidates for each overlong record.

    ``joined_at`` is the index of the merged column, or one past the last if fields are dropped.
    """

    def cell_sql(position: str) -> str:
        merged = "array_join(slice(fields, joined_at + 1, n_surplus + 1), ';')"
        shifted = f"get(fields, {position} + IF({position} > joined_at, n_surplus, 0))"
        return f"IF({position} = joined_at, {merged}, {shifted})"

    headers = ensure_size_stats(
        records.filter("line_id = 0").select("batch_id", "header")
    )
    overlong = overlong_records(records).select(
        *LINE_KEY, split_fields("record").alias("fields")
    )
    with_positions = lookup_join(overlong, headers, ["batch_id"], "inner").selectExpr(
        "*",
        "size(fields) - size(header) AS n_surplus",
        f"transform({header_array_sql()}, name -> int(array_position(header, name) - 1)) AS places",
    )
    exploded = with_positions.selectExpr(
        "*", "explode(sequence(0, size(header))) AS joined_at"
    )
    candidates = exploded.selectExpr(
        *LINE_KEY,
        "bigint(n_surplus) AS n_surplus",
        "struct(joined_at, get(header, joined_at) AS joined_column) AS choice",
        *(
            f"{cell_sql(f'places[{index}]')} AS {cell}"
            for index, cell in enumerate(CELLS)
        ),
    )
    dedup_cols = [*LINE_KEY, "n_surplus", *CELLS]
    deduped = (
        replace_null_markers(candidates, CELLS)
        .groupBy(*dedup_cols)
        .agg(F.max("choice").alias("choice"))
    )
    return deduped.select(*dedup_cols, "choice.*")
