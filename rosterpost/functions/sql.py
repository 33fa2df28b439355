"""Quote identifiers and escape literals for use in Spark SQL expressions."""

from collections.abc import Iterable

Constant = str | int | float | bool | None


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Render a SQL literal. Strings are escaped for both the parser and ``${...}`` variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literals(values: Iterable[Constant]) -> str:
    """Render comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def is_in(value: str, constants: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``constants`` is empty."""
    in_list = literals(constants)
    return f"{value} IN ({in_list})" if in_list else "false"


def struct(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which compares field by field with nulls first."""
    return f"struct({', '.join(map(quote, columns))})"


def pushdown_barrier(expression: str) -> str:
    """Block predicate pushdown through an expensive expression. Use at most once per projection.

    Spark pushes a filter below a projection by inlining the expression at every reference, but never
    pushes a filter below the generator that produces its column.
    """
    return f"explode(array({expression}))"


def names_where(conditions: dict[str, str]) -> str:
    """Build a sorted array of the names whose condition is true."""
    names = (
        f"CASE WHEN {conditions[name]} THEN {literal(name)} END"
        for name in sorted(conditions)
    )
    return f"array_compact(array({', '.join(names)}))"
