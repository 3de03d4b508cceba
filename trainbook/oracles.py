"""Reference SQL for DuckDB, kept as `.sql` files beside the code of each query.

Each file is one SELECT named for what it computes; a `-- needs:` line lists
the other files it reads as tables. `reference_sql(name)` inlines those as
common table expressions, giving one statement over the landing tables
(`journal_files`, `food_days`, `device_samples`, ...) registered as views.
The tests run these statements with DuckDB and compare them with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def _files(extra_dirs=()) -> dict[str, Path]:
    found = {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}
    for d in extra_dirs:
        found.update({p.stem: p for p in sorted(Path(d).rglob("*.sql"))})
    return found


def _parse(path: Path) -> tuple[list[str], str]:
    needs, body = [], []
    for line in path.read_text().splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip()


def reference_sql(name: str, extra_dirs=()) -> str:
    """One DuckDB statement computing `name` from the landing tables."""
    files = _files(extra_dirs)
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str):
        if n in seen:
            return
        seen.add(n)
        for dep in _parse(files[n])[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parse(files[n])[1]}\n)" for n in order[:-1]]
    body = _parse(files[name])[1]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def all_sql(names=None, extra_dirs=()) -> dict[str, str]:
    """Reference SQL for every query (or the given names) that has a file."""
    files = _files(extra_dirs)
    wanted = files if names is None else [n for n in names if n in files]
    return {n: reference_sql(n, extra_dirs) for n in wanted}
