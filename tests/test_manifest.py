"""Tests for manifest-driven loads, using synthetic files."""

import pytest

from ledger_marts.cli import build_parser
from ledger_marts.sources.manifest import parse_manifest
from ledger_marts.sources.tables import ETL_LOG, QUARANTINE
from tests.helpers import assert_rows, write_files

MANIFEST = """
[branches]
table = "ds.md_branch_d"
columns = { branch_id = "bigint", region = "string" }
keys = ["branch_id"]
references = { region = "regions" }

[regions]
path = "maps/regions"
table = "ds.md_region_d"
columns = { code = "string", founded = "date" }
keys = ["code"]
forms = { code = "[A-Z]{2}" }
csv = { delimiter = ";", date_format = "dd.MM.yyyy" }
envelope = { seq = "bigint" }
"""
BRANCHES = [
    "1,2024-01-01,7,AA",
    "2,2024-01-01,7,AA",
    "3,2024-01-01,7,B",
    "4,2024-01-01,x,AA",
]


def test_loads_tables_from_manifest_and_reports_each_record_outcome(
    warehouse, tmp_path
):
    (tmp_path / "feeds.toml").write_text(MANIFEST)
    write_files(
        tmp_path / "maps/regions",
        a="seq;code;founded\n1;AA;31.01.2020\n2;B;31.01.2020\n",
    )
    lines = [
        "seq,file_date,branch_id,region",
        *BRANCHES,
        BRANCHES[1],
        "5,2024-01-01,8,",
    ]
    write_files(tmp_path / "branches", a="\n".join(lines))
    path_args = [
        "--file",
        f"{tmp_path}/feeds.toml",
        "--deliveries",
        str(tmp_path),
        "--output",
        "unused",
    ]
    args = build_parser().parse_args(
        ["manifest", "--warehouse", warehouse.root, *path_args]
    )
    regions, branches = (source.feed.table for source in parse_manifest(MANIFEST))

    for upsert_outcome in ("inserted", "replaced"):
        outcomes = ["superseded", upsert_outcome, "orphan", "bad", upsert_outcome]
        assert_rows(
            args.job(warehouse, args),
            [("regions", 1, upsert_outcome), ("regions", 2, "bad")]
            + [("branches", *outcome) for outcome in enumerate(outcomes, start=1)],
        )
    assert_rows(warehouse.read(regions), [("AA", "2020-01-31")])
    assert_rows(warehouse.read(branches), [(7, "AA"), (8, None)])
    assert_rows(
        warehouse.read(QUARANTINE).select("reject_reason"),
        zip(["code", "orphan", "branch_id"]),
    )
    assert warehouse.read(ETL_LOG).filter("status = 'SUCCEEDED'").count() == 4


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        ('region = "regions"', 'region = "areas"', "does not list"),
        ('region = "regions"', 'branch_id = "branches"', "cycle"),
        ('region = "regions"', 'branch_id = "regions"', "does not match the key"),
        ('keys = ["code"]', "keys = []", "needs a key"),
    ],
)
def test_rejects_invalid_manifest(old, new, message):
    with pytest.raises(ValueError, match=message):
        parse_manifest(MANIFEST.replace(old, new))
