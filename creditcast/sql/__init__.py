"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` computes the result of the job of the same name over the
source tables registered as views (users, loans, loan_totals, purchases,
click_log, model_scores). Shared definitions live in ``_common.sql`` and are
spliced in where a file says ``{common}``. The test suite runs these in
DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if "{common}" in text:
        text = text.replace("{common}", (_HERE / "_common.sql").read_text().strip())
    return text


def expected_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
