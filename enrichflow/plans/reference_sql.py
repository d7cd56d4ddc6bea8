"""Reference SQL (DuckDB dialect) stating what some jobs compute, used to test them.

The tables are registered as views under their names. Queries over the verdict log
share one decoding prelude (``sql/_verdicts.sql``).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Queries that open with the shared verdict-log prelude.
_VERDICT_QUERIES = ["decode_verdict", "ingest_verdict_log", "latest_verdicts",
                    "expire_verdicts", "compact_verdict_log", "eviction_counts"]
_PLAIN_QUERIES = ["classify_response"]


def query(name: str) -> str:
    body = (_DIR / f"{name}.sql").read_text()
    if name in _VERDICT_QUERIES:
        prelude = (_DIR / "_verdicts.sql").read_text()
        if body.lstrip().startswith(","):
            return prelude + body
        return prelude + "\n" + body
    return body


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in _VERDICT_QUERIES + _PLAIN_QUERIES}
