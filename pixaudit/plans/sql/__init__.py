"""DuckDB SQL that states what a report returns, used to test the Spark jobs.

Each ``<name>.sql`` file is one query over the stored tables, registered as
views under their table names.  Queries over the image metadata name the
``image_metadata`` relation; :func:`load` prefixes its independent DuckDB
definition (``image_metadata.sql``) and any other shared relation they use.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared relations other queries may use, in dependency order.
SHARED = ["image_metadata", "checked_deliveries", "valid_delivery_profile"]


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the report queries that have SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED)


def load(name: str) -> str:
    """The complete DuckDB query for report ``name``."""
    body = _read(name).strip().rstrip(";")
    needed: set[str] = set()
    texts = [body]
    while texts:
        text = texts.pop()
        for s in SHARED:
            if s not in needed and re.search(rf"\b{s}\b", text):
                needed.add(s)
                texts.append(_read(s))
    ctes = [_read(s).strip() for s in SHARED if s in needed]
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
