"""Reference SQL (DuckDB dialect) stating what queries return.

Each `<query>.sql` file beside the plan modules is written in the naive form
(every invoice against every snapshot, as the definitions read), independent
of the Spark operators, over views named after the source tables. Tests
compare the operators with it on small tables.

`{limit_model}` in a file stands for the steps of the limit model, which
`steps/limit_model.sql` states once. A file that names a `{run_date}` is
repeated for each Monday that the backtest replays.
"""

from __future__ import annotations

from pathlib import Path

from creditlens.config import DEFAULT_AS_OF
from creditlens.functions.calendar import mondays_before

_HERE = Path(__file__).parent


def _assembled(text: str, model: str) -> str:
    dates = mondays_before(DEFAULT_AS_OF, 13) if "{run_date}" in text else [DEFAULT_AS_OF]
    return "UNION ALL\n".join(text.replace("{limit_model}", model).replace("{run_date}", str(date)) for date in dates)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    model = (_HERE / "steps" / "limit_model.sql").read_text()
    return {p.stem: _assembled(p.read_text(), model) for p in sorted(_HERE.glob("*.sql"))}
