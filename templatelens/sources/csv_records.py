"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know
whether it is inside a quoted field. However, a line can only preserve that quote state, toggle it,
or set it to a fixed value, and the same holds for any sequence of lines. Files are therefore read
as splits of text lines, each split is aggregated into one small summary row, and a running total
over those rows gives each split's initial state.

Splits without multiline fields are not shuffled. The remaining splits assemble their lines into
records independently, and only records that cross a split boundary are merged across splits.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.functions.sql import let, literal, alias_expressions, struct, unpack
from templatelens.operators.joins import Lookup
from templatelens.session import stage
from templatelens.sources.files import read_lines

# An unclosed quote extends its record to the end of the file, which may not fit in a row. Records
# above this size are reported as malformed without being assembled.
MAX_RECORD_BYTES = 512 * 1024**2

_SPLIT_KEY = ["file", "split"]
_RECORD_COLUMNS = ["file", "line_no", "n_lines", "is_header", "text"]


@dataclass(frozen=True)
class Dialect:
    """The field delimiter and quote character. A quote inside an unquoted field is literal text."""

    delimiter: str = ","
    quote: str = '"'

    def __post_init__(self):
        if not self.delimiter or len(self.quote) != 1 or self.quote in self.delimiter:
            raise ValueError("need a delimiter, and one other character as the quote")

    def ends_inside(self, line: str, starts_inside: bool) -> str:
        """Return SQL that checks whether a line ends inside a quoted field."""
        delimiter, quote, open_quoted, unquoted = self._patterns()
        pattern = rf"(?s)\A(?:(?:{open_quoted}{quote}|(?!{quote})){unquoted}{delimiter})*+{open_quoted}\z"
        normalized_line = (
            f"concat({literal(self.quote)}, {line})" if starts_inside else line
        )
        has_quote = f"contains({line}, {literal(self.quote)})"
        return f"IF({has_quote}, {normalized_line} RLIKE {literal(pattern)}, {starts_inside})"

    def fields(self, record: str) -> str:
        """Return SQL that splits and unquotes a record's fields; null if quoting is malformed."""
        delimiter, quote, open_quoted, unquoted = self._patterns()
        pattern = literal(
            rf"(?s)\G{delimiter}({open_quoted}{quote}|(?!{quote}){unquoted})"
        )
        delimiter_sql = literal(self.delimiter)
        quote_sql = literal(self.quote)
        unescaped = f"replace(substr(_field, 2, length(_field) - 2), {quote_sql} || {quote_sql}, {quote_sql})"
        values = f"transform(_written, _field -> IF(startswith(_field, {quote_sql}), {unescaped}, _field))"
        is_fully_parsed = f"array_join(_written, {delimiter_sql}) = {record}"
        raw_fields = f"regexp_extract_all({delimiter_sql} || {record}, {pattern}, 1)"
        return let("_written", raw_fields, f"IF({is_fully_parsed}, {values}, NULL)")

    def _patterns(self) -> tuple[str, str, str, str]:
        """Return regexes: delimiter, quote, quoted field minus its closing quote, unquoted field."""
        delimiter, quote = (
            "".join(rf"\x{{{ord(character):x}}}" for character in text)
            for text in (self.delimiter, self.quote)
        )
        unquoted = (
            f"[^{delimiter}]*+"
            if len(self.delimiter) == 1
            else f"(?:(?!{delimiter}).)*+"
        )
        return delimiter, quote, f"{quote}(?:[^{quote}]++|{quote}{quote})*+", unquoted


def read_records(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the records of a file, or of all files under a folder, in no particular order.

    Each record has a ``file``, a 1-based starting ``line_no``, ``n_lines``, and either ``fields``
    or a ``problem``. ``is_header`` marks each file's first record. The header determines the line
    ending (LF or CRLF), and line breaks in fields are normalized to LF. Blank lines are skipped.
    """
    lines = _read_lines_with_split_info(spark, path, dialect)
    records = (
        lines.filter("is_plain")
        .select(*_RECORD_COLUMNS)
        .union(_assemble_records(lines.filter("NOT is_plain")))
    )
    problem = f"""CASE
        WHEN fields IS NOT NULL THEN NULL
        WHEN text IS NULL THEN 'a quote is not closed within {MAX_RECORD_BYTES} bytes'
        WHEN {dialect.ends_inside("text", False)} THEN 'a quote is never closed'
        ELSE 'text follows a closing quote' END"""
    return (
        records.filter("NOT text <=> ''")
        .selectExpr("*", unpack(struct(fields=dialect.fields("text"))))
        .selectExpr("* EXCEPT (text)", *alias_expressions(problem=problem))
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records from :func:`read_records` with a ``problem`` or the wrong field count.

    ``expected_fields`` is the field count of the header in the record's file.
    """
    field_counts = records.selectExpr(
        "* EXCEPT (fields)",
        *alias_expressions(n_fields="IF(fields IS NULL, NULL, size(fields))"),
    )
    headers = field_counts.filter("is_header").selectExpr(
        "file", "n_fields AS expected_fields"
    )
    problem = """CASE
        WHEN n_fields < expected_fields THEN 'too few fields'
        WHEN n_fields > expected_fields THEN 'too many fields'
        ELSE problem END"""
    output_columns = ("file", "line_no", "n_lines", "n_fields", "expected_fields")
    return (
        Lookup(headers, ["file"])
        .join(field_counts, spread_by="line_no")
        .selectExpr(*output_columns, *alias_expressions(problem=problem))
        .filter("problem IS NOT NULL")
    )


def _read_lines_with_split_info(
    spark: SparkSession, path: str, dialect: Dialect
) -> DataFrame:
    """Read each line with its line number, quote state transition and split metadata."""
    scan_exprs = alias_expressions(
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        line_id="monotonically_increasing_id()",
        opens=dialect.ends_inside("value", False),
        stays=dialect.ends_inside("value", True),
    )
    transition_exprs = alias_expressions(
        fixed="IF(opens = stays, opens, NULL)", flips="int(opens AND NOT stays)"
    )
    # Materialize the splits and line IDs, since a second scan could assign them differently.
    staged_df = stage(read_lines(spark, path).selectExpr("value", *scan_exprs))
    lines = staged_df.selectExpr("*", *transition_exprs)
    has_trailing_cr = r"header.is_crlf AND endswith(value, '\r')"
    line_exprs = alias_expressions(
        line_no="line_id + id_offset",
        n_lines="1L",
        is_header="line_id + id_offset = header.line_no",
        is_last="line_id = last_id",
        text=f"IF({has_trailing_cr}, left(value, length(value) - 1), value)",
    )
    return (
        Lookup(_summarize_splits(lines), _SPLIT_KEY)
        .join(lines, spread_by="line_id")
        .selectExpr(
            *_SPLIT_KEY, "is_plain", "starts_inside", "fixed", "flips", *line_exprs
        )
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's initial state and file ``header``. Plain splits have no multiline fields."""
    file_window = "PARTITION BY file ORDER BY split"
    line_ending = struct(line_id="line_id", is_crlf=r"endswith(value, '\r')")
    agg_exprs = alias_expressions(
        n_lines="count(*)",
        last_id="max(line_id)",
        opens="any(opens)",
        fixed="max_by(fixed, IF(fixed IS NULL, NULL, line_id))",
        fixed_id="max(IF(fixed IS NULL, -1, line_id))",
        flip_ids="collect_list(IF(flips = 1, line_id, NULL))",
        first_text=rf"min(IF(value IN ('', '\r'), NULL, {line_ending}))",
    )
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "* EXCEPT (flip_ids)",
            "size(filter(flip_ids, id -> id > fixed_id)) AS flips",
        )
        .selectExpr("*", f"sum(n_lines) OVER ({file_window}) - last_id AS id_offset")
    )
    header_candidate = struct(
        line_no="first_text.line_id + id_offset", is_crlf="first_text.is_crlf"
    )
    split_exprs = alias_expressions(
        header=f"min(IF(first_text IS NULL, NULL, {header_candidate})) OVER (PARTITION BY file)",
        starts_inside="is_inside",
        is_plain="NOT is_inside AND NOT opens",
    )
    return _with_quote_state(splits, file_window, "false").selectExpr(
        *_SPLIT_KEY, "id_offset", "last_id", *split_exprs
    )


def _with_quote_state(runs: DataFrame, window: str, initial_state: str) -> DataFrame:
    """Add ``is_inside``, which marks lines or splits that start inside a quoted field.

    Each row sets the state to ``fixed`` if that is not null, then toggles it ``flips`` times.
    """
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    base_state = f"coalesce(last(int(fixed) + flips_before, true) {over_preceding}, int({initial_state}))"
    flip_counts = runs.selectExpr(
        "*", f"coalesce(sum(flips) {over_preceding}, 0) AS flips_before"
    )
    return flip_counts.selectExpr(
        "*", f"({base_state} + flips_before) % 2 = 1 AS is_inside"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records, first within each split and then across split boundaries."""
    split_window = "PARTITION BY file, split ORDER BY line_no"
    first_line = "max(IF(is_inside, NULL, line_no))"
    lines_with_state = _with_quote_state(lines, split_window, "starts_inside")
    keyed_lines = lines_with_state.selectExpr(
        "*", f"{first_line} OVER ({split_window}) AS own"
    )
    fragments = stage(_merge_record_fragments(keyed_lines, _SPLIT_KEY))
    at_boundary = "is_inside OR is_last"
    record_keys = (
        fragments.filter(at_boundary)
        .selectExpr("file", "line_no", "is_inside", "octet_length(text) AS size")
        .selectExpr(
            "*", f"{first_line} OVER (PARTITION BY file ORDER BY line_no) AS own"
        )
        .selectExpr(
            "file", "line_no", "own", "sum(size) OVER (PARTITION BY file, own) AS size"
        )
    )
    boundary_fragments = fragments.filter(at_boundary).join(
        record_keys, ["file", "line_no"]
    )
    boundary_fragments = boundary_fragments.withColumn(
        "text", F.expr(f"IF(size > {MAX_RECORD_BYTES}, NULL, text)")
    )
    interior_records = fragments.filter(f"NOT ({at_boundary})").select(*_RECORD_COLUMNS)
    return interior_records.union(
        _merge_record_fragments(boundary_fragments, ["file"]).select(*_RECORD_COLUMNS)
    )


def _merge_record_fragments(pieces: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge fragments that share ``group_keys`` and ``own``, their record's first line number."""
    text = r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')"
    agg_exprs = alias_expressions(
        line_no="min(line_no)",
        n_lines="sum(n_lines)",
        is_header="any(is_header)",
        is_inside="every(is_inside)",
        is_last="any(is_last)",
        text=f"IF(count(text) = 0, NULL, {text})",
    )
    return pieces.groupBy(*group_keys, "own").agg(*map(F.expr, agg_exprs)).drop("own")
