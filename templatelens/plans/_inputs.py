"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from templatelens.sources.tables import read_table, repartition_if_few_splits
from templatelens.templates.documents import current_templates, sound_templates
from templatelens.warehouses.catalogs import Catalog, Warehouse

# Maps each template source (a group of factories) to its parameter file table.
SOURCES = {"factory": "parameter_files", "loader": "loader_parameter_files"}

_CATALOG_TABLES = {
    "left": ("left_objects", "left_columns"),
    "right": ("right_tables", "right_columns"),
}


def read_submissions(
    spark: SparkSession, data_dir: str, source: str = "factory"
) -> DataFrame:
    """Read all raw template submissions for one of the :data:`SOURCES`."""
    return repartition_if_few_splits(
        read_table(spark, data_dir, f"{source}_templates"), "template_id"
    )


def read_valid_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all valid templates."""
    return sound_templates(read_submissions(spark, data_dir))


def current(
    spark: SparkSession, data_dir: str, *kinds: str, source: str = "factory"
) -> DataFrame:
    """Read each factory's current template, filtering its resources to ``kinds`` if given."""
    return current_templates(read_submissions(spark, data_dir, source), *kinds)


def read_catalog(spark: SparkSession, data_dir: str, side: str) -> Catalog:
    """Read the catalog of the ``left`` or ``right`` warehouse."""
    return Catalog(*tables(spark, data_dir, *_CATALOG_TABLES[side]))


def read_warehouse(spark: SparkSession, data_dir: str, side: str) -> Warehouse:
    """Read the catalog and rows of the ``left`` or ``right`` warehouse."""
    return Warehouse(*tables(spark, data_dir, *_CATALOG_TABLES[side], f"{side}_rows"))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
