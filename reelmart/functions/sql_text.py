"""Quoting helpers for building SQL expression strings.

Every `Column` operation is a call into the JVM. Expressions that are repeated for each column of each table are
therefore built as strings and parsed in a single call, which takes milliseconds instead of seconds.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))
