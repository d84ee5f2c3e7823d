"""Independent DuckDB statements of what each query returns.

Each ``<query>.sql`` file states the result of the job of the same name
over the raw extracts, registered as views under their own names.  The
tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text.

    ``{loaded_model}`` in a statement stands for the shared CTEs of
    ``_loaded_model.sql`` (the loaded code lists and parent tables).
    """
    prelude = (_HERE / "_loaded_model.sql").read_text(encoding="utf-8").strip()
    return {p.stem: p.read_text(encoding="utf-8").replace("{loaded_model}", prelude)
            for p in sorted(_HERE.glob("[a-z]*.sql"))}
