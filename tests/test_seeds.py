"""Tests for parsing and loading manually maintained CSV seed files. The malformed inputs are synthetic."""

from shopwright.plans.seeds import load_seeds, seed_table
from shopwright.sources.seeds import CENTER_SCHEMA, read_csv_files, read_csv_texts
from tests.support.inspect import multiset, collect_rows
from tests.support.shop import HEADER


def test_read_csv_files_preserves_quoted_newlines_and_leading_zeros(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        f'{HEADER}\n1,"Two\nLines",46,-133\n9000000001,007,,\n'.encode()
    )
    (tmp_path / "bad.csv").write_bytes(
        f"{HEADER}\n2,Fine,1,1\n3,Lost,north,1\n".encode()
    )
    parsed_df = read_csv_files(spark, str(tmp_path), CENTER_SCHEMA).drop("file_path")
    assert collect_rows(parsed_df) == multiset(
        (True, 1, "Two\nLines", 46.0, -133.0),
        (True, 9000000001, "007", None, None),
        (False, None, None, None, None),
    )


def test_read_csv_texts_enforces_strict_parsing(frame):
    malformed_records = {
        "suffix": "1,a,1.5d,2",
        "float": "1,a,1,2f",
        "hex": "1,a,0x1p3,2",
    }
    malformed_records |= {"open": '1,a,1,"2', "cr": "1,a,1,2\r2,b,1,2"}
    files = [
        (name, f"{HEADER}\n{record}") for name, record in malformed_records.items()
    ]
    files += [
        ("all cr", f"{HEADER}\r1,a,1,2\r"),
        ("long", HEADER + '\r\n+1,"a ""b""",-.5,"1e3"' * 20_000),
    ]
    parsed_df = read_csv_texts(
        frame("file_name STRING, csv_text STRING", *files), CENTER_SCHEMA
    )
    assert collect_rows(parsed_df.where("NOT accepted"), "file_name") == multiset(
        *((name,) for name, _ in files[:-1])
    )
    assert collect_rows(parsed_df.where("accepted")) == {
        ("long", True, 1, 'a "b"', -0.5, 1000): 20_000
    }


def test_load_seeds_creates_and_checks_tables_and_skips_malformed_files(
    warehouse, frame, caplog
):
    files_df = frame(
        "file_name STRING, csv_text STRING",
        ("pair.csv", f"{HEADER}\n1,a,1,1\n2,b,2,2"),
        ("../twins.csv", f"{HEADER}\n1,a,1,1\n1,b,2,2"),
        ("bare.csv", HEADER),
        ("bad.csv", f"{HEADER}\n1,a,1,1\n2,b"),
    )
    load_seeds(warehouse, files_df)
    assert collect_rows(warehouse.read("seed_pair"), "id", "name") == multiset(
        (1, "a"), (2, "b")
    )
    assert warehouse.read("seed_bare").isEmpty()
    assert not warehouse.exists("seed_bad")
    assert set(caplog.messages) == {
        "bad.csv is malformed and was not loaded",
        "seed_bare.row_count: 1 failing",
        f"{seed_table('../twins.csv').name}.id_unique: 1 failing",
    }
