"""What the queries compute, stated a second time in DuckDB SQL so that tests can compare the two.

Each file is one ``SELECT`` over the exported tables. A first line ``-- uses: a, b`` names other
files whose results it reads under those names.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def names() -> set[str]:
    """The names of all statements."""
    stored = (file.name for file in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in stored if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """A statement that runs by itself, with all that it uses in a ``WITH`` clause."""
    parts = ",\n".join(
        f"{part} AS (\n{text})" for part, text in _resolve_dependencies(name).items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    parts: dict[str, str] = {}
    if uses := _USES_PATTERN.match(text):
        for used in uses[1].split(", "):
            parts |= _resolve_dependencies(used)
    return parts | {name: text}
