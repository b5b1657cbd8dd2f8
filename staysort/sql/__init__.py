"""Reference SQL (DuckDB dialect) stating the result of jobs whose output plain SQL can express.

Each ``<job>.sql`` file in this folder reads the tables as views named after
them (search_impressions, ranker_scores, ...).  Tests compare the Spark job
with the SQL result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
