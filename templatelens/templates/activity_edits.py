"""How each workflow's tree of activities was edited from one template to the next.

Comparing activities by position turns one insertion into a change of every later sibling. Here the
two trees are aligned instead. Templates are parsed once and reduced to outlines of names and
digests, and only the workflows whose outlines differ reach the alignment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.sql import let, alias_expressions, struct
from templatelens.functions.text import fold
from templatelens.operators.tree_edits import edit_script_column
from templatelens.session import stage
from templatelens.templates import activity_lists as lists
from templatelens.templates.documents import WORKFLOWS, of_kind
from templatelens.templates.history import (
    PAIR_COLUMNS,
    explode_pair_sides,
    pair_consecutive_templates,
)

_SIDE_FILTERS = {"left": "is_left", "right": "NOT is_left"}
_WORKFLOW_COLUMNS = [*PAIR_COLUMNS, "workflow", "left_activities", "right_activities"]


def compute_edit_scripts(templates: DataFrame) -> DataFrame:
    """The edits of a shortest script for each workflow of successive sound templates.

    Workflows pair by folded name, and an absent one is empty. Two activities are equal if they
    stand under the same key and have the same JSON apart from the activities in them. ``edit`` is
    ``inserted``, ``deleted`` or ``changed``. On each side where it exists, the activity has its
    name, its number in document order and its dotted path.
    """
    outlines = alias_expressions(outlines=_workflow_outlines_expr())
    outlined = stage(templates.selectExpr("factory_id", "template_id", *outlines))
    forests = {
        f"{side}_nodes": f"flatten(collect_list(IF({is_side}, nodes, NULL)))"
        for side, is_side in _SIDE_FILTERS.items()
    }
    left, right = (
        F.expr(f"transform({side}, n -> struct(n.depth, n.label))") for side in forests
    )
    described = {"edit": """CASE
            WHEN e.left_at IS NULL THEN 'inserted'
            WHEN e.right_at IS NULL THEN 'deleted' ELSE 'changed' END"""}
    for side in _SIDE_FILTERS:
        described[f"{side}_activity"] = f"{side}_nodes[e.{side}_at].activity"
        described[f"{side}_activity_no"] = f"e.{side}_at + 1"
        described[f"{side}_path"] = f"{side}_nodes[e.{side}_at].path"
    return (
        explode_pair_sides(pair_consecutive_templates(outlined))
        # Outlines compress so well that their size on disk must not invite a broadcast.
        .join(outlined.drop("factory_id").hint("merge"), "template_id")
        .selectExpr(*PAIR_COLUMNS, "is_left", "inline(outlines)")
        .groupBy(*PAIR_COLUMNS, "workflow")
        .agg(*map(F.expr, alias_expressions(**forests)))
        .filter(left != right)
        .withColumn("script", edit_script_column(left, right))
        .selectExpr(
            *PAIR_COLUMNS,
            "workflow",
            *(
                f"bigint(size({side}_nodes)) AS {side}_activities"
                for side in _SIDE_FILTERS
            ),
            f"inline(transform(script, e -> {struct(**described)}))",
        )
    )


def summarize_edits(scripts: DataFrame) -> DataFrame:
    """For each workflow that :func:`edits` lists, its edit distance and the edits of each kind."""
    kinds = {
        kind: f"count_if(edit = '{kind}')"
        for kind in ("inserted", "deleted", "changed")
    }
    return scripts.groupBy(*_WORKFLOW_COLUMNS).agg(
        *map(F.expr, alias_expressions(edit_count="count(*)", **kinds))
    )


def _workflow_outlines_expr() -> str:
    shell = f"IF(a.has_children, {lists.without_children('a.node')}, a.node)"
    own_text = let("shell", shell, json.fragment("shell"))
    node = json.read(
        "a.node",
        activity=lists.NAME,
        path="array_join(a.path, '.')",
        depth="size(a.path)",
        label=f"unhex(sha2(concat_ws(':', a.list_key, {own_text}), 256))",
    )
    nodes = f"transform({lists.flatten_in_document_order('r.resource')}, a -> {node})"
    outline = struct(workflow=fold("r.resource_name"), nodes=nodes)
    return f"transform({of_kind(WORKFLOWS)}, r -> {outline})"
