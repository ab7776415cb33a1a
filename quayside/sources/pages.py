"""Read master data from landed pages of ERP responses.

A pull is a paginated fetch of all records of a model from one company's system. Pages can fail, be
truncated or land twice, so a pull is used only when all its pages are valid and none is missing.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    max_by,
    posexplode,
    struct,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.ordering import with_running_total
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import repartition_small_input, ensure_size_stats
from quayside.functions.documents import (
    as_integer,
    as_string,
    json_type,
    get_field,
    with_document,
)
from quayside.sources.landing import list_files, with_content

PULL_KEY = ("company_id", "model", "pull_id")

_PAGE_COLUMNS = ("page_id", *PULL_KEY, "page_offset", "fetched_at")

# Each model's declared string fields, mapped to their output column names.
RECORD_FIELDS = {
    "product": {
        "default_code": "article_code",
        "name": "article_description",
        "source_type": "source_type",
        "categ_id": "category",
    },
    "location": {
        "name": "location_name",
        "complete_name": "location_path",
        "usage": "location_usage",
    },
}


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<company id>/<model>/<pull id>/<offset>.json`` files with the ``erp_pages`` schema."""
    page_files = list_files(spark, folder).selectExpr(
        "file_id AS page_id",
        "try_cast(get(folders, 0) AS bigint) AS company_id",
        "get(folders, 1) AS model",
        "try_cast(get(folders, 2) AS bigint) AS pull_id",
        "try_cast(regexp_extract(file_name, '^([0-9]+)[.]json$') AS bigint) AS page_offset",
        "modified_at AS fetched_at",
        "path",
        "size_bytes",
    )
    pages = with_content(page_files.dropna()).withColumn(
        "body", col("content").cast("string")
    )
    return pages.drop("path", "size_bytes", "content")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each ``body`` once, replace it with a ``records`` variant array, and materialize.

    ``n_records`` is the page's record count and ``length`` is the reported total for the pull. Bad
    pages have null ``records`` and ``n_records``. Already parsed pages are returned unchanged.
    """
    if "records" in pages.columns:
        return pages
    records = get_field("document", "result.records", "array<variant>")
    return materialize(
        with_document(repartition_small_input(pages), "body")
        .withColumn("records", when(get_field("document", "error").isNull(), records))
        .select(
            *_PAGE_COLUMNS,
            "records",
            array_size("records").cast("long").alias("n_records"),
            as_integer(get_field("document", "result.length")).alias("length"),
        )
    )


class Pulls:
    """The pulls in a DataFrame of pages, either raw or parsed by :func:`parse_pages`.

    Pulls are validated and selected using one narrow metadata row per page. Only the selected
    pages then have their records exploded from the materialized variants.

    Args:
        model: The model to read records for. Omit it to audit the pulls of all models.
    """

    def __init__(self, pages: DataFrame, model: str | None = None):
        self._pages = parse_pages(
            pages.filter(col("model") == model) if model else pages
        )
        self._model = model

    @cached_property
    def _page_facts(self) -> DataFrame:
        """Page metadata deduplicated by pull and offset, keeping the latest by ``page_id``."""
        metadata_columns = ("page_id", "n_records", "length")
        return self._pages.groupBy(*PULL_KEY, "page_offset").agg(
            F.max("fetched_at").alias("fetched_at"),
            *(max_by(name, "page_id").alias(name) for name in metadata_columns),
        )

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per pull: its status ('failed', 'short' or 'complete') and if it is current."""
        pulls = self._page_facts.groupBy(*PULL_KEY).agg(
            count("*").alias("n_pages"),
            expr("count_if(n_records IS NULL) AS n_bad_pages"),
            expr("coalesce(sum(n_records), 0) AS n_records"),
            expr(
                "max(length) FILTER (WHERE n_records IS NOT NULL) AS expected_records"
            ),
            F.max("fetched_at").alias("fetched_at"),
        )
        status = (
            when(col("n_bad_pages") > 0, "failed")
            .when(col("n_records") < col("expected_records"), "short")
            .otherwise("complete")
        )
        pull_id = col("pull_id")
        window = Window.partitionBy("company_id", "model")
        current_pull = F.max(
            when(status == "complete", struct(pull_id, "fetched_at"))
        ).over(window)
        return pulls.withColumns(
            {
                "status": status,
                "is_current": pull_id.eqNullSafe(current_pull["pull_id"]),
                "is_newest": pull_id == F.max(pull_id).over(window),
                "current_pull_id": current_pull["pull_id"],
                "current_fetched_at": current_pull["fetched_at"],
            }
        )

    def audit(self) -> DataFrame:
        """Return the statuses with each pull's count of distinct record ids."""
        records = self._unpacked(self._page_facts.select(*PULL_KEY, "page_id"))
        n_ids = count_distinct(as_integer(get_field("record", "id"))).alias(
            "n_distinct_ids"
        )
        id_counts = records.groupBy(*PULL_KEY).agg(n_ids)
        return self.statuses.join(id_counts, list(PULL_KEY), "left").fillna(
            {"n_distinct_ids": 0}
        )

    def field_profile(self) -> DataFrame:
        """Count records and pulls by model, ``field`` and ``json_type``.

        An undeclared field or a type change indicates schema drift in the source system.
        Incomplete pulls are included; records that are not JSON objects contribute no fields.
        """
        records = self._unpacked(self._page_facts.select(*PULL_KEY, "page_id"))
        fields = explode(col("record").try_cast("map<string, variant>")).alias(
            "field", "value"
        )
        declared_fields = [
            f"{model}/{name}"
            for model, names in RECORD_FIELDS.items()
            for name in ("id", *names)
        ]
        return (
            records.select(*PULL_KEY, fields)
            .groupBy(*PULL_KEY, "field", json_type("value").alias("json_type"))
            .count()
            .groupBy("model", "field", "json_type")
            .agg(F.sum("count").alias("n_records"), count("*").alias("n_pulls"))
            .withColumn(
                "is_declared", concat_ws("/", "model", "field").isin(declared_fields)
            )
        )

    def unusable_newest(self) -> DataFrame:
        """Return the latest pulls that failed or are short, with the pull each falls back to."""
        return self.statuses.filter("is_newest AND NOT is_current").select(
            *PULL_KEY, "status", "current_pull_id", "current_fetched_at"
        )

    def current_records(self) -> DataFrame:
        """Return the records of each company's latest complete pull."""
        return self.records(self.statuses.filter("is_current").select(*PULL_KEY))

    def records(self, pulls: DataFrame) -> DataFrame:
        """Return the given pulls' records: pull columns, ``position``, ``id`` and model fields."""
        fields = RECORD_FIELDS[self._model]
        pages = with_running_total(
            self._page_facts, PULL_KEY, ["page_offset"], "n_records", "n_so_far"
        )
        selected_pages = lookup_join(
            pages, ensure_size_stats(pulls), PULL_KEY, "inner", ["page_id"]
        ).selectExpr(*pulls.columns, "page_id", "n_so_far - n_records AS n_before")
        return self._unpacked(selected_pages).select(
            *pulls.columns,
            expr("n_before + index + 1 AS position"),
            as_integer(get_field("record", "id")).alias("id"),
            *(
                as_string(get_field("record", field)).alias(name)
                for field, name in fields.items()
            ),
        )

    def _unpacked(self, selected_pages: DataFrame) -> DataFrame:
        """Explode the selected pages to one row per ``record``, with its ``index`` in the page."""
        # Materialize for accurate size stats, so a small page list joins without shuffling records.
        pages = self._pages.select("page_id", "records").join(
            materialize(selected_pages), "page_id"
        )
        return pages.select(
            *selected_pages.columns, posexplode("records").alias("index", "record")
        )
