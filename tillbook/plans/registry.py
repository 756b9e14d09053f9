"""Registry of jobs by name, and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillbook.plans.catalog import barcodes, refresh
from tillbook.plans.costs import imports as cost_imports
from tillbook.plans.costs import reports as cost_reports
from tillbook.plans.ingest import files, pages
from tillbook.plans.orders import catch_up, register
from tillbook.plans.orders import reports as order_reports
from tillbook.plans.payments import monthly, reconciliation
from tillbook.plans.payments import refresh as payment_refresh
from tillbook.plans.stock import audit, requests, sync
from tillbook.plans.stock import reports as stock_reports
from tillbook.plans.streams import incremental

Job = Callable[..., DataFrame]

_MODULES = (
    catch_up,
    register,
    order_reports,
    monthly,
    reconciliation,
    payment_refresh,
    sync,
    audit,
    requests,
    stock_reports,
    barcodes,
    refresh,
    cost_imports,
    cost_reports,
    pages,
    files,
    incremental,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql(name: str) -> str:
    """Render ``<name>.sql``, recursively inlining each ``{{other}}`` file as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )


def get_result_queries() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one, assuming default options."""
    return {name: render_sql(name) for name in JOBS if name in _SQL_FILES}
