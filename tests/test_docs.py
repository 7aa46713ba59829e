"""Check that every CLI command and query is documented."""

from pathlib import Path

from fizzlake.commands import COMMANDS
from fizzlake.registry import discover_queries

ROOT = Path(__file__).parents[1]


def find_undocumented_names(doc_path: str, names) -> list[str]:
    text = (ROOT / doc_path).read_text(encoding="utf-8")
    return [name for name in names if f"`{name}`" not in text]


def test_readme_lists_every_command():
    names = (command.__name__.replace("_", "-") for command in COMMANDS)
    assert find_undocumented_names("README.md", names) == []


def test_query_docs_list_every_query():
    assert find_undocumented_names("docs/queries.md", discover_queries()) == []
