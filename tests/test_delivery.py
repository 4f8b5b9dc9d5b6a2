"""Tests for CSV file ingestion. Malformed lines and invalid values are synthetic."""

import random
import re

import pytest

from tallyhouse import model
from tallyhouse.sources import csv_lines
from tallyhouse.sources.csv_lines import CsvLines
from tests.support import assert_rows_equal, collect_rows, run_sql

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
SELLER_HEADER = ",".join(model.SELLERS.columns)
SELLER_FILES = {
    "part-2.csv": [
        "s1,1,x,SP",
        "s3,north,x,SP",
        's4,1,x,"SP',
        "",
        "007,1,x,SP",
        "07,1,x,SP",
    ],
    "part-3.csv": [],
    "part-10.csv": [
        's2,01037.0,"two\r\nlines",PR',
        "s3,3,x,SP",
        "s4,4,NA,SP",
        "7,1,x,SP",
        "s1,9",
    ],
}


def parse_csv_sequentially(content, n_fields):
    """Yield (text, is_readable) in file order, falling back to one line when no record matches."""
    record_pattern = re.compile(
        rf"({CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{n_fields - 1}}})\r?\n"
    )
    line_pattern = re.compile(r"([^\n]*?)\r?\n")
    offset = line_pattern.match(content).end()
    while offset < len(content):
        match = record_pattern.match(content, offset) or line_pattern.match(
            content, offset
        )
        offset = match.end()
        if match[1]:
            yield match[1], match.re is record_pattern


@pytest.mark.parametrize("n_fields", [1, 3])
def test_parallel_parsing_matches_sequential_parsing(
    session_with, tmp_path, monkeypatch, n_fields
):
    rng = random.Random(n_fields)
    fragments = [
        "é",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\r",
        "\n",
        "\n",
        "\r\n",
        'a,"b\n',
        '",c\n',
        '",,"\n',
    ]
    contents = [
        "head\n" + "".join(rng.choices(fragments, k=k)) + "\n"
        for k in (4000, 0, 3, 1500)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_lines, "_NEIGHBOURHOOD", 8)
    session = session_with({"spark.sql.files.maxPartitionBytes": "700"})

    records_df = CsvLines(session, str(tmp_path)).records(n_fields).orderBy("line_no")

    expected = [
        row for content in contents for row in parse_csv_sequentially(content, n_fields)
    ]
    assert sum("\n" in text for text, _ in expected) > 20
    assert collect_rows(records_df, "text", "is_readable") == expected


@pytest.mark.parametrize("broken", ['"s10,1,x,SP', 's10,1,"x,SP', 's10,1,x,"SP'])
def test_unclosed_quote_invalidates_only_its_own_line(session_with, tmp_path, broken):
    lines = [broken if n == 10 else f"s{n},1,x,SP" for n in range(1000)]
    (tmp_path / "raw_sellers.csv").write_text("\n".join([SELLER_HEADER, *lines]))
    session = session_with({"spark.sql.files.maxPartitionBytes": "4k"})

    records_df = CsvLines(session, str(tmp_path / "raw_sellers.csv")).records(4)

    assert len(records_df.inputFiles()) > 4
    assert_rows_equal(
        collect_rows(records_df, "text", "is_readable"),
        [(line, line != broken) for line in lines],
    )


@pytest.fixture(scope="module")
def delivery(shop, tmp_path_factory):
    """Write the small shop as CSV without line numbers. Sellers span three files with bad rows."""
    data_dir = tmp_path_factory.mktemp("delivery")
    for table in set(model.TABLES) - {model.SELLERS}:
        rows = run_sql(shop, f"SELECT {', '.join(table.columns)} FROM {table.raw_name}")
        rows.write_csv(str(data_dir / f"{table.raw_name}.csv"))
    with (data_dir / "raw_order_payments.csv").open("a") as payments_file:
        payments_file.write("o1,1.0,card,1,0.125\no1,1,card,1,5\no1,2,card,1,1e3\n")
    with (data_dir / "raw_order_reviews.csv").open("a") as reviews_file:
        reviews_file.writelines(
            f"{10**17 + n},o5,{score},,,,\n" for n, score in enumerate("12x")
        )
    (data_dir / "shops").mkdir()
    for name, lines in SELLER_FILES.items():
        (data_dir / "shops" / name).write_bytes(
            "\r\n".join([SELLER_HEADER, *lines, ""]).encode()
        )
    return {"data_dir": str(data_dir), "file_names": {"sellers": "shops"}}
