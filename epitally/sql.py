"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify the Spark code.

Each `.sql` file is stored next to its query and favours a literal implementation of the rules over performance.
A first line of `-- uses: a, b` declares the other files it selects from. `${a}` expands to
the full statement for `a`, so that it can be run on filtered input tables.
"""

import re
from pathlib import Path

_LIBRARY = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build a self-contained SELECT over the input tables for `name`.sql, with its dependencies as CTEs."""
    files = {
        path.stem: path
        for root in (_LIBRARY, *extra_roots)
        for path in root.glob("*/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        text = files[cte_name].read_text(encoding="utf-8")
        if text.startswith(_USES_PREFIX):
            for dependency in (
                text.splitlines()[0].removeprefix(_USES_PREFIX).split(",")
            ):
                add_cte(dependency.strip())
        ctes[cte_name] = re.sub(
            r"\$\{(\w+)\}", lambda match: build_statement(match[1], *extra_roots), text
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{text})" for cte_name, text in ctes.items())
        + f"\nFROM {name}"
    )
