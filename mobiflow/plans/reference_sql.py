"""Reference statements of the reports in DuckDB SQL.

Each ``<name>.sql`` file beside the plan modules states what one job returns,
written independently of the Spark code, over views named like the raw
tables (``exchange_records``, ``exchange_lines``, ``companion_requests``).
Report statements read the CTEs ``typed`` (accepted rows), ``stays`` (with
destination, start_date, stay_length, grant_amount, language) and
``classified`` (with period and extended); ``reference_sql`` puts those in
front.  The tests run both engines on the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Statements that read the raw tables directly rather than the typed views.
RAW_STATEMENTS = {"typed_records", "scan_exchange_lines", "late_deliveries", "column_quality_profile"}
# Statements that also read ``scanned`` (split legacy lines) and ``typed_lines``.
LINE_STATEMENTS = {"ingest_exchange_lines", "ingest_line_rejects", "ingest_all_sources"}
# Statements that also read ``consolidated`` (repeated deliveries counted once).
CONSOLIDATED_STATEMENTS = {"consolidated_exchanges", "completed_countries", "open_data_table", "partnership_periods"}


def _read(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in {"stay_views", "consolidated_rows"})


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``."""
    body = _read(name)
    if name in RAW_STATEMENTS:
        return body
    views = (
        "WITH typed_all AS (" + _read("typed_records") + "),\n"
        "typed AS (SELECT * EXCLUDE (n_fields, reason, raw_home_country) FROM typed_all WHERE reason IS NULL),\n"
        + _read("stay_views")
    )
    if name in LINE_STATEMENTS | CONSOLIDATED_STATEMENTS:
        typed_lines = _read("typed_records").replace("FROM exchange_records", "FROM scanned")
        views += ",\nscanned AS (" + _read("scan_exchange_lines") + "),\ntyped_lines AS (" + typed_lines + ")"
    if name in CONSOLIDATED_STATEMENTS:
        views += ",\neverything AS (" + _read("ingest_all_sources") + "),\nconsolidated AS (" + _read("consolidated_rows") + ")"
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + views[len("WITH ") :] + ",\n" + body[len("WITH RECURSIVE") :].lstrip()
    if body[:4].upper() == "WITH":
        return views + ",\n" + body[4:].lstrip()
    return views + "\n" + body
