"""DuckDB SQL stating the expected result for the jobs whose results SQL can state.

Each ``<name>.sql`` beside this module computes what the job of that name
returns, over tables registered as views under their own names.  Shared
pieces (``{valid_logins}``, ``{restored_windows}``, ``{request_bounds}``) are
substituted in.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PARTS = ("valid_logins", "restored_windows", "request_bounds")
# stream jobs whose sink equals a batch job's result
SAME_AS = {"stream_exact_totals": "final_totals", "stream_window_table": None,
           "stream_store_restore": "window_store_restore", "stream_hopping_totals": "hopping_totals",
           "stream_session_totals": "session_totals"}


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def expand(sql: str) -> str:
    parts = {
        "valid_logins": _read("valid_logins"),
        "restored_windows": _read("restored_windows"),
        "request_bounds": _read("request_bounds"),
    }
    for _ in range(3):
        for k, v in parts.items():
            sql = sql.replace("{" + k + "}", v)
    return sql


def sql_for(name: str) -> str:
    return expand(_read(name))


def all_sql() -> dict[str, str]:
    out = {}
    for p in sorted(HERE.glob("*.sql")):
        if p.stem in PARTS:
            continue
        out[p.stem] = sql_for(p.stem)
    for stream_name, batch_name in SAME_AS.items():
        if batch_name:
            out[stream_name] = out[batch_name]
    return out
