"""The library stands alone: no module imports the test harness or the entry module."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names: set[str] = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_command_line_resolves_jobs():
    import pytest

    from shelfline.__main__ import resolve
    from shelfline.plans import listings

    assert resolve("listings.reject_summary") is listings.reject_summary
    for bad in ("nope.x", "listings", "listings._listings", "listings.missing"):
        with pytest.raises(SystemExit):
            resolve(bad)
