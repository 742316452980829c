"""URL parsing expressions that extract the page and brand from shop links."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted

BRAND_FUNCTION = "get_brand_name"

# Captures everything after the last /brand/ that has text on both sides. With (?d) only a line feed
# ends a line. Anchoring at line starts finds the same match, in linear instead of quadratic time.
BRAND_PATTERN = "(?dm)^.+/brand/(.+)"


def _brand_sql(url_column: str) -> str:
    return f"nullif(regexp_extract({quoted(url_column)}, '{BRAND_PATTERN}', 1), '')"


def brand_name(url_column: str) -> Column:
    """Extract the brand from `url_column` without trimming or URL-decoding it; null if there is no brand."""
    return F.expr(_brand_sql(url_column))


def register_brand_function(spark: SparkSession, database: str | None = None) -> None:
    """Create or replace the SQL UDF `get_brand_name(web_link)`.

    The function is persisted in `database` if given, and is session-scoped otherwise. Spark inlines its body.
    """
    function_prefix = (
        f"FUNCTION {quoted(database)}." if database else "TEMPORARY FUNCTION "
    )
    spark.sql(
        f"CREATE OR REPLACE {function_prefix}{BRAND_FUNCTION}(web_link STRING) RETURNS STRING "
        f"COMMENT 'The brand that a link of the shop names, or null' RETURN {_brand_sql('web_link')}"
    )


def normalize_brand(brand: Column) -> Column:
    """Lowercase a brand name and remove its spaces to match the format used in URLs."""
    return F.replace(F.lower(brand), F.lit(" "), F.lit(""))


def extract_brand_key(url_column: str) -> Column:
    """Extract the brand from `url_column`, strip any trailing path or query string, and apply `normalize_brand`."""
    return normalize_brand(
        F.substring_index(strip_query_string(brand_name(url_column)), "/", 1)
    )


def strip_query_string(url: Column | str) -> Column:
    """Remove the query string from a URL."""
    return F.substring_index(url, "?", 1)
