"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns,
over the input tables registered as views under their own names.  The test
suite runs both and compares them.  ``{current_results}`` and
``{current_lap_times}`` expand to the shared definitions of the processed
tables after every delivery.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("current_results", "current_lap_times", "results_history", "decoded_messages",
          "part_edges", "part_bfs", "unescaped_bulletins", "calculated_points")
#: Files that are job SQL but are also embedded by other jobs.
EMBEDDED = ("results_as_of", "part_graph_degrees", "parse_access_log", "item_cosine_similarity")


def _raw(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The SQL of one job, with shared definitions expanded."""
    text = _raw(name)
    for _ in range(3):
        for shared in SHARED + EMBEDDED:
            text = text.replace("{" + shared + "}", _raw(shared))
    return text


def all_reference_sql() -> dict[str, str]:
    """Every job's SQL by job name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if p.stem not in SHARED}
