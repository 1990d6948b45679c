"""DuckDB formulations of the queries whose result SQL can state exactly.

They are independent re-statements used to test the Spark plans: the tables are registered as
views under their own names, and each query is composed from shared CTE fragments (clean bars,
day summaries, window tables) followed by its own body. Fragments end with a comma; the body
either adds further CTEs and a final ``SELECT`` or is a bare ``SELECT``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Fragments each query builds on, in order.
WINDOWS = ("clean_bars", "day_summary", "window_table")
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "ingest_price_bars": ("clean_bars",),
    "ingest_vol_bars": ("clean_bars",),
    "daily_bars": ("clean_bars",),
    "tuesday_weeks": ("clean_bars",),
    "trading_calendar": ("clean_bars",),
    "expiry_dates": ("clean_bars",),
    "cumulative_returns": ("clean_bars",),
    "expiry_windows": WINDOWS,
    "weekly_range_metrics": WINDOWS,
    "range_exceedance": WINDOWS,
    "range_percentiles": WINDOWS,
    "band_reliability": WINDOWS,
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    head = "".join(_strip_comments(_read(f)) + "\n" for f in DEPENDENCIES[name])
    body = _strip_comments(_read(name)).strip()
    if body.upper().startswith("SELECT"):
        head = head.rstrip().rstrip(",")
    return head + "\n" + body + "\n"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in DEPENDENCIES}
