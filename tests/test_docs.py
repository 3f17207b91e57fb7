"""Tests that every query and command is documented."""

from pathlib import Path

from loanloom.catalog import all_queries
from loanloom.commands import COMMANDS

ROOT = Path(__file__).parents[1]


def find_undocumented_names(names, doc_path):
    text = (ROOT / doc_path).read_text(encoding="utf-8")
    return [name for name in names if f"`{name}`" not in text]


def test_every_query_is_documented():
    assert find_undocumented_names(all_queries(), "docs/queries.md") == []


def test_every_command_is_documented():
    names = (command.__name__.replace("_", "-") for command in COMMANDS)
    assert find_undocumented_names(names, "README.md") == []
