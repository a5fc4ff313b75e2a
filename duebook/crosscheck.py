"""Plain DuckDB statements of what the queries return, for checking them with a second engine.

Each package keeps its statements in `sql/<name>.sql`. They are written for clarity, not scale, and
expect the input tables as views. A line `-- uses: a, b` makes other statements available as tables.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def list_crosscheck_names() -> list[str]:
    """The names of all statements, including those that only serve others."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/sql/*.sql"))


def build_crosscheck_sql(name: str) -> str:
    """The named statement, made self-contained."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    lines = path.read_text(encoding="utf-8").splitlines(keepends=True)
    used = [
        part.strip()
        for line in lines
        if line.startswith(USES_DIRECTIVE)
        for part in line.removeprefix(USES_DIRECTIVE).split(",")
    ]
    body = "".join(line for line in lines if not line.startswith(USES_DIRECTIVE))
    if not used:
        return body
    definitions = ",\n".join(
        f"{part} AS (\n{build_crosscheck_sql(part)})" for part in used
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})\n"
