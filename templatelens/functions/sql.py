"""Helpers for quoting and composing Spark SQL expression strings."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column or field name; dots are not treated as path separators."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(**expressions: str) -> list[str]:
    """Build select expressions, each aliased to its keyword argument name."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def struct(**fields: str) -> str:
    """Build a struct from the given fields, in keyword argument order."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Uses ``aggregate`` over an empty array, so the finish function receives the initial value.
    Unlike ``transform``, this does not copy the result.
    """
    return f"aggregate(array(), {value}, (_kept, _none) -> _kept, {name} -> {body})"


def unpack(record: str) -> str:
    """Build a select expression that expands a struct's fields into columns.

    Uses a generator instead of ``record.*`` so that an expensive struct is evaluated once per row:
    downstream filters and projections cannot be pushed into it and recompute it.
    """
    return f"inline(array({record}))"
