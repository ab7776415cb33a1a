"""Parse extract cells into typed values. Malformed cells parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, substring

from quayside.functions.text import SPACE_CLASS

PRICE_TYPE = "decimal(11,2)"
TOTAL_TYPE = "decimal(38,2)"

_PRICE_PATTERN = "[0-9]{1,9}(?:[.,][0-9]{1,2})?"
_COUNT_PATTERN = "[0-9]{1,4}"
_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}"
_PADDING_PATTERN = f"[{SPACE_CLASS}]*+"


def parse_price(cell: str) -> Column:
    """Parse a price: up to nine digits, then optionally a comma or dot and one or two decimals."""
    return expr(
        f"cast(replace({_extract_full_match_sql(cell, _PRICE_PATTERN)}, ',', '.') AS {PRICE_TYPE})"
    )


def parse_count(cell: str) -> Column:
    """Parse an integer of one to four digits."""
    return expr(f"int({_extract_full_match_sql(cell, _COUNT_PATTERN)})")


def parse_date(cell: str) -> Column:
    """Parse a valid date from 1900 to 2099 in strict ``DD/MM/YYYY`` format."""
    iso_date_sql = f"array_join(reverse(split({_extract_full_match_sql(cell, _DATE_PATTERN)}, '/')), '-')"
    return expr(f"try_cast({iso_date_sql} AS date)")


def line_value() -> Column:
    """Return a line's unit price times its quantity as an exact decimal."""
    return parse_price("prix_vente_unit") * parse_count("qte")


def ship_month() -> Column:
    """Format a line's ship date as ``YYYY-MM``, or 'unknown' if it is missing or invalid."""
    month = substring(parse_date("sdt_dt_enlev").cast("string"), 1, 7)
    return coalesce(month, lit("unknown"))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def _extract_full_match_sql(cell: str, pattern: str) -> str:
    """Build SQL that returns the stripped cell if it fully matches the pattern, otherwise null."""
    return rf"nullif(regexp_extract({cell}, r'\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z'), '')"
