"""Reference implementations of each query in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, named after what they compute. They
favor readability over performance, and the tests compare the Spark jobs against them. A statement
references raw tables and other statements by name. ``${name}`` inlines a statement as a subquery,
so that it sees any raw table that an enclosing ``WITH`` has shadowed with a filtered version.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


class Specification:
    """Registry of the library's SQL statements, plus any found under ``extra_roots``."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        files = [file for root in roots for file in root.rglob("*.sql")]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build runnable SQL for the named statement, with its dependencies as CTEs."""
        dependencies, unvisited = {}, [name]
        while unvisited:
            cte_name = unvisited.pop()
            references = _TABLE_REFERENCE_PATTERN.findall(self._texts[cte_name])
            dependencies[cte_name] = [ref for ref in references if ref in self]
            unvisited += [
                ref for ref in dependencies[cte_name] if ref not in dependencies
            ]
        sorted_names = TopologicalSorter(dependencies).static_order()
        ctes = [
            f"{cte_name} AS (\n{self._text(cte_name)})" for cte_name in sorted_names
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"({self.statement(match[1])})", self._texts[name]
        )
