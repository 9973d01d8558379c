"""Reference SQL definitions of job results.

Each job with an exactly defined result has a DuckDB query in `<job name>.sql` next to its module.
These queries favour readability over scalability, and the tests compare job output against them.
Other SQL files contain shared fragments and exact baselines for evaluating estimates and models.
A `{{name}}` placeholder in a query expands to the contents of `name.sql`.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql(template: str) -> str:
    """Recursively expand the `{{name}}` placeholders in a SQL template."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql(match[1])}", template)


def load_sql(name: str) -> str:
    """Load `<name>.sql` and expand its placeholders."""
    return render_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference query for the job with default arguments, or None if it has none."""
    return load_sql(job.__name__) if job.__name__ in _find_sql_files() else None
