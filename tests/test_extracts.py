"""Tests for directory trees of CSV extracts. The malformed files and unusual file names are synthetic."""

from pathlib import Path

import pytest
from flightlens.session import GROUP_ROWS_KEY, overridden
from flightlens.sources.unpacking import unpack_archive
from tests.support import rows, table

CSV_FILES = {
    "a.csv": [
        "Origin,Dest,Remarks",
        'AAA,BBB,"one, ""two"" \\"',
        "  ",
        " AAA ,NA,",
        "Origin,Dest,Remarks",
        "\t",
    ],
    "deep/er still/b (1).csv": [
        "",
        '\ufeff"Dest",Origin',
        "CCC",
        "CCC,DDD,surplus",
        "",
        "CCC,DDD",
        "CCC,DDD",
    ],
    "_hidden/../[x]*:é%20.csv": ["origin,Dest,a.`b", "lower,EEE,odd"],
    "pending.csv": ["FlightDate,Origin,Dest,ArrDelayMinutes"],
    "blank.csv": ["", " "],
    "ignored.CSV": ["Origin", "ZZZ"],
    "a.csv.bak": ["Origin", "ZZZ"],
}

EXPECTED_RECORDS = [
    (None, "CCC", None),
    (None, "EEE", None),
    ("\t", None, None),
    (" AAA ", None, None),
    ("AAA", "BBB", 'one, "two" \\'),
    *[("DDD", "CCC", None)] * 3,
    ("Origin", "Dest", "Remarks"),
]


def create_extract_lines_df(spark, files):
    records = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, "extract_lines", *reversed(records))


def test_unpack_archive_restores_directory_tree_under_root(spark):
    root = Path(
        unpack_archive(create_extract_lines_df(spark, CSV_FILES)).removeprefix("file:")
    )
    assert sum(path.is_file() for path in root.rglob("*")) == len(CSV_FILES)
    for name in ("deep/er still/b (1).csv", "a.csv.bak"):
        assert [part.read_text().splitlines() for part in (root / name).iterdir()] == [
            CSV_FILES[name]
        ]


@pytest.mark.parametrize("lines, part_bytes", [("10", 9999), ("9999", 40)])
def test_unpack_archive_splits_large_file_into_parts(spark, lines, part_bytes):
    archive_df = create_extract_lines_df(
        spark, {"long.csv": ["Origin", *(f"A{i:02}" for i in range(40))]}
    )
    with overridden(spark, {GROUP_ROWS_KEY: lines}):
        root = Path(unpack_archive(archive_df, part_bytes).removeprefix("file:"))
    parts = [path.read_text().splitlines() for path in root.glob("long.csv/*.csv")]
    assert all(part[0] == "Origin" and len(part) <= 11 for part in parts)
    assert sum(len(part) - 1 for part in parts) == 40
