"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside this module is a DuckDB query over the job's
tables registered as views under their names (``stat_messages``,
``stat_lines``, ``profile_store``, ``events``).  The tests run a job and its
SQL over the same small tables and compare the results.
"""

from importlib import resources


def reference_sql() -> dict:
    """Job name -> SQL text for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
