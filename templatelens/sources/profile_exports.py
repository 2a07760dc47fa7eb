"""Read, write and parse CSV exports of externally computed date profiles.

Left-side lines contain schema, table, column, value and count; right-side lines add a leading
catalog field. Records are split with a strict regex because Spark's CSV parser silently repairs
malformed quoting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.functions.sql import literal, alias_expressions, struct, unpack
from templatelens.functions.text import fold
from templatelens.functions.times import parse_sql_time, round_to_millis
from templatelens.operators.joins import Lookup
from templatelens.session import stage
from templatelens.sources import mounted
from templatelens.sources.files import read_lines

COLUMN_KEY = ("side", "table_catalog", "table_schema", "table_name", "column_name")

_FIELD_AND_COMMA_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_FILE_PATH_PATTERN = r"/side=([^/]+)/file_id=(-?[0-9]+)/[^/]+\z"
_COUNT_PATTERN = r"\A[0-9]{1,18}\z"


def write_files(lines: DataFrame, folder: str) -> None:
    """Write export lines to a new folder in the layout that :func:`read_files` expects."""
    partition_cols = ("side", "file_id")
    sorted_df = (
        lines.filter("side IN ('left', 'right')")
        .selectExpr(*partition_cols, "line_no", "coalesce(line_text, '') AS value")
        .repartition(*partition_cols)
        .distinct()
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
    )
    if not mounted.can_create(lines.sparkSession, folder):
        sorted_df.write.partitionBy(*partition_cols).text(folder, lineSep="\n")
        return
    file_id_expr = "coalesce(string(bigint(file_id)), '__HIVE_DEFAULT_PARTITION__')"
    path_expr = f"concat('side=', side, '/file_id=', {file_id_expr}, '/part-00000.txt')"
    mounted.write_lines(
        sorted_df.selectExpr(*alias_expressions(path=path_expr), "value"), folder
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``line_text`` and ``line_no`` from the files in ``<folder>/side=<side>/file_id=<id>/``.

    Lines are LF-delimited. Large files are read as parallel splits, and only the per-split line
    counts are combined to assign line numbers.
    """

    def extract_from_path(group: int) -> str:
        match_expr = (
            f"nullif(regexp_extract(path, {literal(_FILE_PATH_PATTERN)}, {group}), '')"
        )
        return f"coalesce({match_expr}, raise_error(concat('no side and file id in the path ', path)))"

    split_key = ["path", "split_start"]
    lines = stage(
        read_lines(spark, folder).selectExpr(
            "value",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
        )
    )
    preceding_lines_expr = (
        "sum(size) OVER (PARTITION BY path ORDER BY split_start) - size"
    )
    offsets_df = (
        lines.groupBy(*split_key)
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("size"))
        .selectExpr(
            *split_key,
            f"{preceding_lines_expr} + 1 - first_serial AS shift",
            *alias_expressions(
                side=extract_from_path(1), file_id=f"bigint({extract_from_path(2)})"
            ),
        )
    )
    joined_df = Lookup(offsets_df, split_key).join(lines, spread_by="serial")
    return joined_df.selectExpr(
        "file_id", "side", "serial + shift AS line_no", "value AS line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty, non-header lines, recording any validation error in ``problem``.

    Names are normalized and values are rounded to milliseconds. Supports streaming DataFrames.
    """
    record_expr = "IF(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text)"
    quoted_fields_expr = (
        f"regexp_extract_all(record || ',', {literal(_FIELD_AND_COMMA_PATTERN)}, 1)"
    )
    fields_expr = (
        f"""IF(contains(record, '"'), {quoted_fields_expr}, split(record, ','))"""
    )
    value_expr = f"trim({_unquoted_field_expr(-2)})"
    parsed_struct = struct(
        table_catalog=f"IF(side = 'right', {fold(_unquoted_field_expr(-6))}, NULL)",
        table_schema=fold(_unquoted_field_expr(-5)),
        table_name=fold(_unquoted_field_expr(-4)),
        column_name=fold(_unquoted_field_expr(-3)),
        has_value=f"lower({value_expr}) NOT IN ('', 'null')",
        exact_value=parse_sql_time(value_expr),
        row_count=f"try_cast(regexp_extract({_unquoted_field_expr(-1)}, {literal(_COUNT_PATTERN)}, 0) AS BIGINT)",
    )
    error_expr = """CASE
        WHEN side IS NULL OR side NOT IN ('left', 'right') THEN 'unknown side'
        WHEN contains(record, '"') AND array_join(fields, ',') <> record THEN 'broken quoting'
        WHEN size(fields) <> IF(side = 'left', 5, 6) THEN 'wrong number of fields'
        WHEN '' IN (table_catalog, table_schema, table_name, column_name) THEN 'empty name'
        WHEN has_value AND exact_value IS NULL THEN 'bad value'
        WHEN row_count IS NULL THEN 'bad count'
        END"""
    return (
        lines.selectExpr("*", *alias_expressions(record=record_expr))
        .filter("line_no <> 1 AND record <> ''")
        .selectExpr("*", unpack(struct(fields=fields_expr)))
        .selectExpr("*", unpack(parsed_struct))
        .selectExpr(
            "file_id",
            "line_no",
            "line_text",
            *COLUMN_KEY,
            *alias_expressions(column_value=round_to_millis("exact_value")),
            "row_count",
            *alias_expressions(problem=error_expr),
        )
    )


def get_distinct_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return deduplicated valid rows, so redelivering a line, block or file is idempotent."""
    return (
        parsed_df.filter("problem IS NULL")
        .select(*COLUMN_KEY, "column_value", "row_count")
        .distinct()
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the reason for each."""
    return parsed_df.filter("problem IS NOT NULL").selectExpr(
        "file_id", "line_no", "side", "line_text", "problem AS reason"
    )


def _unquoted_field_expr(position_from_end: int) -> str:
    """Build SQL to unquote a field. Indexing from the end gives both layouts the same positions."""
    raw = f"try_element_at(fields, {position_from_end})"
    unquoted = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
    return f"""IF(startswith({raw}, '"'), {unquoted}, {raw})"""
