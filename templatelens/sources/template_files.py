"""Read submissions from a folder of JSON files instead of a table."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from templatelens.functions.sql import literal, alias_expressions
from templatelens.operators.keys import repeated_keys
from templatelens.sources import mounted
from templatelens.sources.tables import escape_glob

_FILE_NAME_PATTERN = r"/([0-9]+)/([0-9]+)(?:[-_. ][^/]*)?\.json\z"
_PART_NUMBER_PATTERN = (
    r"/(?:part_no=(?=[0-9]++/)|[^/]*?(?=[0-9]++\.json))([0-9]++)(?:/[^/]++|\.json)\z"
)
_PART_NAME_PATTERN = (
    rf"/(?:factory_id=)?(-?[0-9]++)/(?:template_id=)?(-?[0-9]++){_PART_NUMBER_PATTERN}"
)
_IS_PART = f"path RLIKE {literal(_PART_NUMBER_PATTERN)}"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_template_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<factory_id>/<template_id>[-anything].json`` as one row per submission.

    The file name becomes the description, and the UTC modification time becomes the export time.
    Empty and non-UTF-8 files get a null body and are rejected downstream; empty files also get a
    null export time. A path with a missing ID or a duplicate template ID fails the job before
    anything is written.
    """
    identity_exprs = _identity_exprs(
        _FILE_NAME_PATTERN, "<factory_id>/<template_id>.json"
    )
    files_df, paths_df = _list_files(spark, folder, "*.json")
    if duplicate := repeated_keys(
        paths_df.selectExpr(*identity_exprs), ["template_id"]
    ).first():
        raise ValueError(
            f"several files in {folder} have the template id {duplicate.template_id}"
        )
    return _with_bodies(files_df, paths_df, identity_exprs)


def read_linked_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<factory_id>/<template_id>/<anything><part_no>.json`` as one row per part.

    The result has the columns of :func:`read_template_files` plus ``part_no``. Hive-style partition
    paths (``factory_id=1/template_id=2/part_no=0/``) are also supported. Files without a part
    number, such as an export's master and parameter files, are ignored.
    """
    if root := mounted.resolve_mounted_path(spark, folder):
        return read_listed_parts(list_parts(spark, root))
    files_df, paths_df = (df.filter(_IS_PART) for df in _list_files(spark, folder, "*"))
    return _with_bodies(files_df, paths_df, _part_identity_exprs())


def stream_linked_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows of :func:`read_linked_parts`, reading each path once and skipping empty files.

    Files must appear atomically, e.g. by rename. To resend a part, use a new file name.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    # The default maxFileAge ignores files more than a week older than the newest one.
    files_df = reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(
        escape_glob(folder)
    )
    return files_df.filter(_IS_PART).selectExpr(
        *_part_identity_exprs(), *_content_exprs()
    )


def list_parts(spark: SparkSession, root: str) -> DataFrame:
    """List the part files under a mounted folder using a distributed listing."""
    return mounted.list_files(spark, root).filter(_IS_PART)


def read_listed_parts(listing_df: DataFrame) -> DataFrame:
    """Read the files from :func:`list_parts` into the schema of :func:`read_linked_parts`."""
    null_if_empty = {
        name: f"IF(length > 0, {name}, NULL)"
        for name in ("modificationTime", "content")
    }
    files_df = mounted.with_contents(listing_df).selectExpr(
        "path", *alias_expressions(**null_if_empty)
    )
    return files_df.selectExpr(*_part_identity_exprs(), *_content_exprs())


def _part_identity_exprs() -> list[str]:
    part_no_expr = f"try_cast(regexp_extract(path, {literal(_PART_NAME_PATTERN)}, 3) AS INT) AS part_no"
    return [
        *_identity_exprs(
            _PART_NAME_PATTERN, "<factory_id>/<template_id>/<part_no>.json"
        ),
        part_no_expr,
    ]


def _identity_exprs(pattern: str, layout: str) -> list[str]:
    def extract_id(group: int) -> str:
        id_expr = (
            f"try_cast(regexp_extract(path, {literal(pattern)}, {group}) AS BIGINT)"
        )
        return f"coalesce({id_expr}, raise_error(concat('expected {layout} but found ', path)))"

    return alias_expressions(
        template_id=extract_id(2),
        factory_id=extract_id(1),
        description="substring_index(path, '/', -1)",
    )


def _list_files(
    spark: SparkSession, folder: str, glob_pattern: str
) -> tuple[DataFrame, DataFrame]:
    """Return the matching files and their paths. Empty files appear only in the paths DataFrame."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    files_df = reader.load(escape_glob(folder))
    paths = pa.array(map(unquote, files_df.inputFiles()), pa.string())
    return files_df, spark.createDataFrame(pa.table({"path": paths}))


def _content_exprs() -> list[str]:
    strip_bom_expr = "IF(startswith(content, X'EFBBBF'), substr(content, 4), content)"
    return alias_expressions(
        exported_at="convert_timezone('UTC', modificationTime)",
        body=f"try_validate_utf8(string({strip_bom_expr}))",
    )


def _with_bodies(
    files_df: DataFrame, paths_df: DataFrame, identity_exprs: list[str]
) -> DataFrame:
    empty_files_df = paths_df.selectExpr(*identity_exprs).exceptAll(
        files_df.selectExpr(*identity_exprs)
    )
    return files_df.selectExpr(*identity_exprs, *_content_exprs()).unionByName(
        empty_files_df, allowMissingColumns=True
    )
