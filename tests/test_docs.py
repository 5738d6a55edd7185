"""Check that the documented query list stays in sync with the query registry."""

import re
from pathlib import Path

from spendcells.queries import QUERIES


def test_every_query_is_documented_once():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(
        re.findall(r"^\| `(\w+)` \|[^|]+\|$", markdown, re.MULTILINE)
    ) == sorted(QUERIES)
