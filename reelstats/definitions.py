"""SQL definitions of the named queries, where available."""

from reelstats.catalog import QUERIES
from reelstats.jobs import sql as job_sql
from reelstats.plans import sql as plan_sql
from reelstats.steps import sql as step_sql
from reelstats.streaming import sql as stream_sql

SQL: dict[str, str] = {
    name: getattr(module, name.upper())
    for module in (job_sql, plan_sql, stream_sql, step_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
