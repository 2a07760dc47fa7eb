"""SQL expressions for comparing, sorting and joining names.

Both warehouses and the factory service ignore case and trailing spaces in names. Names are
therefore compared in normalized (*case-folded*) form and reported with their original spelling.
"""

from templatelens.functions.sql import literals, alias_expressions, struct


def fold(text: str) -> str:
    """Lowercase ``text`` and trim trailing spaces, preserving accents and leading spaces."""
    return f"lower(rtrim({text}))"


def fold_columns(*columns: str) -> list[str]:
    """Return select expressions that case-fold the given columns and keep their names."""
    return alias_expressions(**{column: fold(column) for column in columns})


def matches(text: str, *options: str) -> str:
    """Check if ``text`` is one of the constant ``options`` after case folding; null for null."""
    return f"{fold(text)} IN ({literals(option.lower() for option in options)})"


def reference_key(text: str) -> str:
    """Return the case-folded reference, or null if it is empty and so refers to nothing."""
    return f"nullif({fold(text)}, '')"


def name_order(text: str) -> str:
    """Return a sort key that orders by case-folded text, then by exact text, with nulls first."""
    return struct(folded=fold(text), exact=text)


def join_names(names: str) -> str:
    """Join an array of non-null names with commas, in name order; null if it is empty."""
    sorted_names = (
        f"sort_array(transform({names}, _name -> {name_order('_name')})).exact"
    )
    return f"IF(size({names}) > 0, array_join({sorted_names}, ', '), NULL)"


def name_list(name: str, *, distinct: bool = False) -> str:
    """Aggregate a group's non-null names into a sorted, comma-separated string; null if none."""
    collect_fn = "collect_set" if distinct else "collect_list"
    return join_names(f"{collect_fn}({name})")
