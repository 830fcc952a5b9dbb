"""Parse TOML manifests that define related feeds, so that adding a table requires no code.

Each ``[name]`` section defines a :class:`Feed` with a primary key::

    [branches]
    path = "branches"                # relative to the deliveries directory; defaults to feed name
    table = "ds.md_branch_d"
    columns = { branch_id = "bigint", code = "string", opened = "date", currency_id = "bigint" }
    keys = ["branch_id"]
    references = { currency_id = "currencies" }       # foreign key to a feed with a one-column key
    csv = { delimiter = ";", date_format = "dd.MM.yyyy" }
    forms = { code = "[A-Z]{2}" }

``partition_by``, ``checks``, ``optional``, ``omitted``, ``envelope``, ``order_by`` and
``multi_line`` map to the ``Table`` and ``Feed`` fields of the same name.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from ledger_marts.functions.csv_text import CsvFormat
from ledger_marts.sources.feeds import ENVELOPE_COLUMNS, Feed
from ledger_marts.sources.tables import Table


@dataclass(frozen=True)
class Source:
    """A feed, its input path, and the table referenced by each foreign key column."""

    feed: Feed
    path: str
    references: Mapping[str, Table]


def parse_manifest(text: str) -> list[Source]:
    """Return the manifest's sources in dependency order. Circular references raise an error."""
    sections = tomllib.loads(text)
    foreign_keys = {
        name: section.get("references", {})
        for name, section in sorted(sections.items())
    }
    dependencies = {
        name: list(references.values()) for name, references in foreign_keys.items()
    }
    if unknown_feeds := {
        parent for parents in dependencies.values() for parent in parents
    } - set(sections):
        raise ValueError(
            f"the manifest refers to {', '.join(sorted(unknown_feeds))} but does not list it"
        )
    sources: dict[str, Source] = {}
    for name in TopologicalSorter(dependencies).static_order():
        feed = _build_feed(name, **sections[name])
        references = {
            column: sources[parent].feed.table
            for column, parent in foreign_keys[name].items()
        }
        for column, table in references.items():
            if [table.columns[key] for key in table.keys] != [feed.columns.get(column)]:
                raise ValueError(
                    f"{column} of {name} does not match the key of {table.name}"
                )
        sources[name] = Source(feed, sections[name].get("path", name), references)
    return list(sources.values())


def _build_feed(
    name: str, table: str, columns: dict[str, str], keys: list[str], **section
) -> Feed:
    if not keys:
        raise ValueError(f"{name} needs a key")
    partition_cols = tuple(section.pop("partition_by", ()))
    csv = CsvFormat(**section.pop("csv", {}))
    section.setdefault(
        "order_by",
        "seq" if "seq" in section.get("envelope", ENVELOPE_COLUMNS) else None,
    )
    options = {
        option: tuple(value) if isinstance(value, list) else value
        for option, value in section.items()
        if option not in ("path", "references")
    }
    return Feed(
        name, Table(table, columns, tuple(keys), partition_cols), csv, **options
    )
