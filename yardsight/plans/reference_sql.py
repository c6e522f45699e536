"""Reference SQL (DuckDB dialect) stating what several reports return.

Each report with a closed-form definition has a ``<name>.sql`` file beside
this module, written against views named after the yard tables.  Tests
run both the Spark plan and the SQL over the same files and compare.
``{name}`` in a file stands for the text of ``<name>.sql``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()

    def whole(text: str) -> str:
        return re.sub(r"\{([a-z]\w+)\}", lambda part: whole(out[part[1]]), text)

    return {name: whole(text) for name, text in out.items()}
