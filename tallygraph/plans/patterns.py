"""Jobs over the skip-pattern files stored in ``skip_patterns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygraph.sources.patterns import invalid_patterns, pattern_sets
from tallygraph.sources.tables import skip_pattern_rows


def read_skip_patterns(spark: SparkSession, base: str) -> DataFrame:
    """set_name, pattern, first_line_no: each set's distinct patterns, exactly as written."""
    return pattern_sets(skip_pattern_rows(spark, base))


def validate_skip_patterns(spark: SparkSession, base: str) -> DataFrame:
    """pattern_id, set_name, pattern of rows that are not valid Java regular expressions."""
    return invalid_patterns(skip_pattern_rows(spark, base))


# Reference SQL for DuckDB over ``skip_patterns`` registered as a view.
READ_SKIP_PATTERNS_SQL = (
    "SELECT set_name, pattern, CAST(min(line_no) AS INTEGER) AS first_line_no FROM skip_patterns GROUP BY 1, 2"
)
