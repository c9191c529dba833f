from __future__ import annotations

from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.support import assert_rows_equal, at, create_df
from tidemark.operators.schema import (
    BIGINT,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    extend_schema,
    schema_of,
)
from tidemark.sinks.staging import StagingArea, new_run_id
from tidemark.sources.csv_records import parse_records

SCHEMA = schema_of(id=BIGINT, text=TEXT, time=TIME)


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, str(tmp_path))


def test_special_characters_round_trip(spark, staging):
    characters = '\r\n",\\N \0#\ufeff'
    texts = [
        None,
        'x"' * 50_000,
        *(
            "".join(chars)
            for size in range(5)
            for chars in product(characters, repeat=size)
        ),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    df = create_df(spark, "first string, number int, last string", rows)
    staging.write(df, "texts", "1")
    assert_rows_equal(staging.read("texts", "1", df.schema), rows)


@pytest.mark.parametrize("text", ["\ufeffmark", "#comment", "", None])
def test_special_values_at_start_of_file_round_trip(spark, staging, text):
    df = create_df(spark, "only string", [(text,)])
    staging.write(df, "texts", "1")
    assert_rows_equal(staging.read("texts", "1", df.schema), [(text,)])


def test_numbers_and_timestamps_round_trip(spark, staging):
    rows = [
        (-(2**63), 0.1 + 0.2, 0.5, at("2024-03-10 02:30:00.000001"), True),
        (2**63 - 1, 5e-324, 3.0, at("0001-01-01"), False),
        (0, -1.7976931348623157e308, None, at("1582-10-10 23:59:59.999999"), None),
    ]
    df = create_df(
        spark, "a bigint, b double, c float, d timestamp_ntz, e boolean", rows
    )
    staging.write(df, "values", "1")
    assert_rows_equal(staging.read("values", "1", df.schema), rows)


def test_files_are_plain_headerless_csv(spark, staging, tmp_path):
    rows = [
        (1, 'é,"b"', at("2024-01-02 03:04:05.5")),
        (2, None, None),
        (3, "", at("2024-01-02")),
    ]
    staging.write(create_df(spark, SCHEMA, rows).coalesce(1), "t", "run")
    [file] = (tmp_path / "t" / "run").glob("part-*")
    assert (
        file.read_bytes().decode()
        == '1,"é,""b""",2024-01-02 03:04:05.5\n2,\\N,\\N\n3,"",2024-01-02 00:00:00\n'
    )


def test_staging_an_existing_run_fails(spark, staging):
    staging.write(create_df(spark, SCHEMA, [(1, "first", None)]), "t", "7")
    with pytest.raises(AnalysisException, match="already exists"):
        staging.write(create_df(spark, SCHEMA, [(2, "second", None)]), "t", "7")
    two_runs_df = create_df(
        spark, extend_schema(SCHEMA, run=INT), [(2, "", None, 6), (3, "", None, 7)]
    )
    with pytest.raises(FileExistsError):
        staging.write_runs(two_runs_df, "t", "run")
    assert_rows_equal(staging.read_runs("t", SCHEMA), [(1, "first", None, "7")])


def test_reads_only_part_files_of_completed_runs(staging, tmp_path):
    files = {
        "1/part-0": "1,a,\\N\n",
        "1/_SUCCESS": "",
        "1/notes": "x\n",
        "1/_temporary/part-0": "9,z,\\N\n",
        "2/part-0": "2,b,\\N\n",
    }
    for name, text in files.items():
        (tmp_path / "t" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "t" / name).write_text(text)
    assert_rows_equal(staging.read_runs("t", SCHEMA), [(1, "a", None, "1")])
    with pytest.raises(FileNotFoundError):
        staging.read("t", "2", SCHEMA)


# These records and those in the last test are intentionally malformed.
@pytest.mark.parametrize(
    "record", ["1,a", "1,a,\\N,extra", "one,a,\\N", "1,a,2023-02-29 00:00:00"]
)
def test_read_fails_on_malformed_record(staging, tmp_path, record):
    run_dir = tmp_path / "t" / "1"
    run_dir.mkdir(parents=True)
    (run_dir / "_SUCCESS").touch()
    (run_dir / "part-0").write_text(record + "\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        staging.read("t", "1", SCHEMA).collect()


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_path_segments(staging, name):
    with pytest.raises(ValueError):
        staging.folder("t", name)


def test_run_ids_are_unique_and_time_ordered():
    ids = [new_run_id() for _ in range(100)]
    assert len(set(ids)) == 100 and ids[0] < ids[-1]


def test_records_are_validated_independently(spark):
    valid_records = {
        '1,"a,""b""\n",1.5,2022-01-02 03:04:05.6': (
            1,
            'a,"b"\n',
            1.5,
            at("2022-01-02 03:04:05.6"),
            None,
        ),
        r',"\N",\N,""': (None, None, None, None, None),
        '"-1",,1e3,': (-1, "", 1000.0, None, None),
    }
    reject_reasons = {
        **dict.fromkeys(
            [None, "", "1,a,1", "1,a,1,,", '1,"open,1,', '1,a"b,1,', '1,a,1,,"open'],
            "shape",
        ),
        **dict.fromkeys([" 1,a,1,", "2147483648,a,1,", "1.0,a,x,"], "count"),
        **dict.fromkeys(["1,a,Infinity,", "1,a,1e999,", "1,a,1f,"], "amount"),
        **dict.fromkeys(
            [
                "1,a,1,0000-00-00 00:00:00",
                "1,a,1,2022-02-30 00:00:00",
                "1,a,1,2022-01-01",
            ],
            "time",
        ),
    }
    raw_df = create_df(
        spark,
        "record string",
        [(record,) for record in [*valid_records, *reject_reasons]],
    )
    parsed_df = parse_records(
        raw_df, "record", schema_of(count=INT, text=TEXT, amount=DOUBLE, time=TIME)
    )
    assert_rows_equal(
        parsed_df.filter("reason IS NULL"),
        [(record, *fields) for record, fields in valid_records.items()],
    )
    assert_rows_equal(
        parsed_df.filter("reason IS NOT NULL").select("record", "reason"),
        reject_reasons.items(),
    )
