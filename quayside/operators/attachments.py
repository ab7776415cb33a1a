"""Resolve the stored workbooks to attach to a run's completion notification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import fits_broadcast
from quayside.functions.documents import as_string, get_field
from quayside.functions.text import format_template

# Mail servers reject attachments larger than this.
MAX_ATTACHMENT_BYTES = 20 * 2**20

# The stages to attach for each outcome, in order, mapped to the manifest key holding their path.
# A stage without a key uses its default file name in the run's output directory.
ATTACHED_STAGES = {
    "completed": {"A6": "a6_path", "A4": None, "A5B": None},
    "nothing_to_import": {"A4": "a4_path", "A5B": "a5b_path"},
    "empty_extract": {"A3": "a3_path"},
}


def expected_attachments(manifests: DataFrame) -> DataFrame:
    """Return the ``attachment_no``, ``stage`` and ``path`` of each file per valid parsed manifest.

    The path is null if the manifest is missing a string field needed to build it.
    """

    def get_string_field(key: str) -> Column:
        return as_string(get_field("document", key))

    def build_attachment(stage: str, path_key: str | None) -> Column:
        file_stem = concat(
            lit(f"/{stage}_EXTRACTION_"), "feed", lit("_"), get_string_field("date_tag")
        )
        path = (
            get_string_field(path_key)
            if path_key
            else concat(get_string_field("output_dir"), file_stem, lit(".xlsx"))
        )
        return struct(lit(stage).alias("stage"), path.alias("path"))

    attachments = (
        when(
            col("outcome") == outcome,
            array(*(build_attachment(*item) for item in stages.items())),
        )
        for outcome, stages in ATTACHED_STAGES.items()
    )
    return (
        manifests.filter("status = 'valid'")
        .select("manifest_id", "feed", posexplode(coalesce(*attachments)))
        .selectExpr(
            "manifest_id", "pos + 1 AS attachment_no", "feed", "col.stage", "col.path"
        )
    )


def resolve_attachments(
    expected: DataFrame, listing: DataFrame, max_bytes: int = MAX_ATTACHMENT_BYTES
) -> DataFrame:
    """Join each attachment to the latest listed file with that exact path, and add a ``status``.

    The status is 'attached', 'missing' or 'too_large', and ``reason`` explains why a file is not
    attached. The size limit applies per file.
    """
    expected = materialize(expected)
    path = concat_ws("/", "feed", "area", "folder", "file_name").alias("path")
    entries = listing.select(path, "entry_id", "modified_at", "size_bytes")
    if fits_broadcast(paths := expected.select("path")):
        # Few listed files are attachments, so filter out the rest before the shuffle.
        entries = entries.join(broadcast(paths), "path", "left_semi")
    latest_files = (
        entries.groupBy("path")
        .agg(F.max(struct("modified_at", "entry_id", "size_bytes")).alias("newest"))
        .select("path", "newest.entry_id", "newest.size_bytes")
    )
    is_missing = isnull("entry_id")
    is_too_large = col("size_bytes") > max_bytes
    status = (
        when(is_missing, "missing")
        .when(is_too_large, "too_large")
        .otherwise("attached")
    )
    reason = (
        when(isnull("path"), "the manifest does not say where it lies")
        .when(is_missing, format_template("nothing is stored at {path}"))
        .when(
            is_too_large,
            format_template(
                f"its {{size_bytes}} bytes exceed the limit of {max_bytes}"
            ),
        )
    )
    return lookup_join(
        expected, materialize(latest_files), ["path"], "left", ["manifest_id"]
    ).select(
        *expected.columns,
        "entry_id",
        "size_bytes",
        status.alias("status"),
        reason.alias("reason"),
    )
