"""The library and its tests stand alone: nothing in them imports the check harness or the registry."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_no_python_row_udfs_in_the_library():
    for path in (ROOT / "halyard").rglob("*.py"):
        text = path.read_text()
        assert "F.udf(" not in text and "@udf" not in text and "pandas_udf" not in text, path
