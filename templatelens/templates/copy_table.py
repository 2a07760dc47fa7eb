"""Pivot copy activities into a wide table with one column per distinct setting."""

from pyspark.sql import DataFrame

from templatelens.functions.text import fold_columns
from templatelens.operators.pivot import discover_columns, collect_cell_map, pivot_cells
from templatelens.session import stage
from templatelens.templates.activities import copy_attributes

ROW_KEY = ("template_id", "workflow", "activity")


def copy_settings(templates: DataFrame) -> DataFrame:
    """Return one row per top-level copy activity, with its settings in the ``cells`` map.

    Map keys are case-folded setting names. This is the same data as :func:`copy_activities`, but
    the schema is fixed and supports any number of distinct settings.
    """
    attributes = copy_attributes(templates).selectExpr(
        *ROW_KEY, *fold_columns("attribute"), "attribute_value"
    )
    return collect_cell_map(attributes, ROW_KEY, "attribute", "attribute_value")


def copy_activities(templates: DataFrame) -> DataFrame:
    """Return one row per top-level copy activity: :data:`ROW_KEY`, then one column per setting."""
    settings = stage(copy_settings(templates))
    setting_names = settings.selectExpr("explode(map_keys(cells)) AS setting")
    return pivot_cells(settings, discover_columns(setting_names, "setting"))
