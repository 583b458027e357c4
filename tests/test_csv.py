"""Tests for CSV parsing and validation. The malformed files are synthetic and deliberately corrupted."""

import io
import tracemalloc
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from reelmart.operators.rows import create_literal_df
from reelmart.schemas import ACTORS, MANIFEST, MOVIES, RELEASES
from reelmart.sources import jobs
from reelmart.sources.csv_files import CsvFiles, cast_to_schema, read_csv
from reelmart.sources.csv_text import (
    READ_AHEAD_BYTES,
    parse_block_records,
    ends_in_quotes,
    read_block,
)
from reelmart.sources.landing import list_deliveries
from reelmart.sources.tables import load
from tests.deliveries import csv_bytes, read_source_files, land, parse_csv, source_files
from tests.helpers import assert_same_rows

EDGE_CASE_TEXTS = [
    'a "q", b',
    "two\nlines",
    "cr\r\nlf",
    "\n\n",
    "",
    "NA",
    "0042",
    "back\\slash\\",
    " x ",
    "#",
    "\U0001f3ac",
    '"',
]


def parse_in_blocks(content, block_bytes, n_fields=2):
    stream, in_quotes, records = io.BytesIO(content), False, []
    for start in range(0, len(content), block_bytes):
        records += parse_block_records(
            stream, start, start + block_bytes, in_quotes, n_fields
        )[0].to_pylist()
        in_quotes = ends_in_quotes(
            read_block(stream, start, start + block_bytes)[1], in_quotes
        )
    return [[field.decode() for field in record] for record in records]


def parse_by_character(text):
    """Parse CSV text with a reference state machine. Blank lines and records with an unclosed quote have no fields."""
    records, fields, state = [], [], "start"
    for pos, character in enumerate(text):
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1])
                if character == '"'
                else (state, fields[-1] + character)
            )
        elif character == "\n":
            records = [*records, fields]
            fields = []
            state = "start"
        elif text[pos : pos + 2] != "\r\n":
            fields = fields or [""]
            if character == ",":
                fields, state = [*fields, ""], "start"
            else:
                fields[-1] += "" if (character, state) == ('"', "start") else character
                state = "quoted" if character == '"' and state != "plain" else "plain"
    return records + ([[]] if state == "quoted" else [fields] if fields else [])


@hypothesis_settings(max_examples=3000, deadline=None, database=None)
@given(
    st.text('a",\n\ré', max_size=30),
    st.integers(1, 12),
    st.integers(1, 3),
    st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_block_parser_matches_reference_for_any_block_size(
    text, block_bytes, n_fields, encoding
):
    assert parse_in_blocks(
        text.encode(encoding), block_bytes, n_fields
    ) == parse_by_character(text)


@pytest.mark.parametrize("block_bytes", [3, 100])
@pytest.mark.parametrize(
    ("content", "records"),
    [
        (b"1,a\rb\n", [["1", "a\rb"]]),
        (b"1,a\r2,b\n", [["1", "a\r2", "b"]]),
        (b"1,a\r\r\n2,b\r", [["1", "a\r"], ["2", "b\r"]]),
        (b'1,"a\r"\r\n2,\r"b\n', [["1", "a\r"], ["2", '\r"b']]),
    ],
)
def test_bare_carriage_return_is_not_a_line_terminator(content, records, block_bytes):
    assert parse_in_blocks(content, block_bytes) == records


def test_unclosed_quote_is_scanned_with_bounded_memory():
    stream = io.BytesIO(b'id,name\n1,"Ann\n' + b"2,Bob\n" * 1_000_000)
    parse_block_records(stream, 0, 8, False, 2)
    tracemalloc.start()
    records, unparsed_span = parse_block_records(stream, 0, 1_000, False, 2)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert records.to_pylist() == [[b"id", b"name"], []] and unparsed_span[:2] == (
        8,
        6_000_015,
    )
    assert peak_bytes < 8 * READ_AHEAD_BYTES


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_text_round_trips_unchanged(spark, tmp_path, block_bytes):
    rows = list(enumerate(EDGE_CASE_TEXTS * 3))
    content = (
        b"\xef\xbb\xbf" + csv_bytes(ACTORS, rows) + b'NA,5" disk\n,\n7.0,no line end'
    )
    landing_dir = land(tmp_path / "with space & 100%", {"actors.csv": content})
    actual_df = read_csv(spark, f"{landing_dir}/actors.csv", ACTORS, block_bytes)
    assert_same_rows(
        actual_df, [*rows, (None, '5" disk'), (None, ""), (7, "no line end")]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"name,id\nAnn,1\n", "needs the fields"),
        (b"id,name\n1\n", "needs the fields"),
        (b"id,name\n1.5,Ann\n", "id must be bigint but is: 1.5"),
        (b"id,name\n1,\xff\n", "INVALID_UTF8_STRING"),
        (b"", "needs the fields"),
    ],
)
def test_strict_read_fails_on_invalid_file(spark, tmp_path, content, complaint):
    with pytest.raises(PySparkException, match=complaint):
        read_csv(spark, land(tmp_path, {"actors.csv": content}), ACTORS).collect()


def test_cast_to_schema_requires_declared_columns_in_order(spark):
    raw_df = create_literal_df(
        spark, [("1.0", "007"), (None, None)], "id string, name string"
    )
    assert_same_rows(cast_to_schema(raw_df, ACTORS.schema), [(1, "007"), (None, None)])
    with pytest.raises(ValueError, match="expected the columns"):
        cast_to_schema(raw_df.select("name", "id"), ACTORS.schema)


@pytest.mark.parametrize("block_bytes", [16, 1 << 20])
def test_bad_records_include_record_number_and_reason(spark, tmp_path, block_bytes):
    lines = [
        b"id,country,date,type,rating",
        b'1,"North\nland",2020-02-29,Disc,06',
        b'x,Estra,"2021-02-29",Disc,',
        b'2,Estra,"2021-02-29",Disc,',
        b"",
        b"3,Estra,NA,Disc,,extra",
        b"4,Estr\xe1,NA,Disc,",
        b",,,,",
        b'5,Estra,NA,Disc,"never closed\n6,Estra,NA,Disc,',
    ]
    contents = {
        "1-releases.csv": b"\n".join(lines),
        "2-actors.csv": b"ID,name\nx\n",
        "3-actors.csv": b"",
        "4-actors.csv": b"id,name",
    }
    deliveries_df = list_deliveries(
        spark, land(tmp_path, contents), ["releases.csv", "actors.csv"]
    )
    files = CsvFiles(deliveries_df, [RELEASES, ACTORS], block_bytes)

    assert_same_rows(
        files.verdicts().select("file_id", "status", "n_records", "n_bad_records"),
        [
            (1, "bad_records", 8, 6),
            (2, "bad_header", None, None),
            (3, "bad_header", None, None),
            (4, "ok", 0, 0),
        ],
    )
    bad_records_df = files.bad_records()
    assert_same_rows(
        bad_records_df.select(
            "file_id", "record_no", "reason", "column_name", "raw_value"
        ),
        [
            (1, 2, "bad_value", "id", "x"),
            (1, 3, "bad_value", "date", "2021-02-29"),
            (1, 4, "field_count", None, None),
            (1, 5, "field_count", None, None),
            (1, 6, "bad_value", "country", "Estr�"),
            (1, 8, "field_count", None, None),
            (2, 0, "bad_header", None, None),
            (3, 0, "bad_header", None, None),
        ],
    )
    start, end, prefix = bad_records_df.filter("record_no = 8").first().unsplit
    assert contents["1-releases.csv"][start:end] == prefix == lines[-1]
    valid_df = files.good_rows(RELEASES, skip=bad_records_df.filter("record_no = 0"))
    assert_same_rows(
        valid_df,
        [(1, "North\nland", date(2020, 2, 29), "Disc", "06"), (None, "", None, "", "")],
    )


def test_duplicate_files_must_match_on_name_and_content(spark, catalogue):
    ann_csv = csv_bytes(ACTORS, [(1, "Ann")])
    bob_csv = csv_bytes(ACTORS, [(1, "Bob")])
    files = source_files(
        ("actors.csv", ann_csv),
        ("actors.csv", bob_csv),
        ("crew.csv", ann_csv),
        ("actors.csv", ann_csv),
        ("x.csv", ann_csv),
    )
    validation_df = jobs.validate_csv_files(
        spark, catalogue(source_files=files)
    ).select("file_id", "copy_of")
    assert_same_rows(validation_df, [(1, None), (2, None), (3, None), (4, 1)])


def test_validation_results_match_python_reference(spark, medium_data):
    expected = []
    for spec in MANIFEST:
        first_id_by_content = {}
        for file_id, content in read_source_files(medium_data, spec.csv_name):
            rows, errors = parse_csv(content, spec)
            result = (
                "bad_records" if errors else "ok",
                len(rows) + len(errors),
                len(errors),
            )
            if errors and errors[0][1] == "bad_header":
                result = ("bad_header", None, None)
            expected.append(
                (file_id, spec.name, *result, first_id_by_content.get(content))
            )
            first_id_by_content.setdefault(content, file_id)
    assert_same_rows(jobs.validate_csv_files(spark, medium_data), expected)


def test_films_from_valid_files_match_python_reference(spark, medium_data):
    parsed = {
        file_id: parse_csv(content, MOVIES)
        for file_id, content in read_source_files(medium_data, "movies.csv")
    }
    expected_films = [
        (file_id, *row)
        for file_id, (rows, errors) in parsed.items()
        if not errors
        for row in rows
    ]
    assert_same_rows(jobs.read_movies_csv(spark, medium_data), expected_films)
    rejected_files = [(file_id,) for file_id, (_, errors) in parsed.items() if errors]
    assert_same_rows(
        spark.table("quarantine.refused_files").select("file_id"), rejected_files
    )


def test_each_record_is_either_loaded_or_quarantined(spark, medium_data, tmp_path):
    quarantined_df = jobs.quarantine_csv_records(spark, medium_data, str(tmp_path))
    expected = []
    for spec in MANIFEST:
        parsed = {
            file_id: parse_csv(content, spec)
            for file_id, content in read_source_files(medium_data, spec.csv_name)
        }
        expected += [
            (file_id, *error)
            for file_id, (_, errors) in parsed.items()
            for error in errors
        ]
        valid_rows = [row for rows, _ in parsed.values() for row in rows]
        assert_same_rows(load(spark, f"{tmp_path}/accepted/raw", spec.name), valid_rows)
    assert_same_rows(quarantined_df, expected)


def test_latest_seed_file_overwrites_table(spark, catalogue, tmp_path):
    old_csv = b"THEME,THEME_GROUP\nold,Old\n"
    new_csv = 'THEME,THEME_GROUP\r\n"Café, ""noir"" ",Crime\r\n'.encode()
    data_dir = catalogue(
        source_files=source_files(
            ("theme_groups.csv", old_csv), ("theme_groups.csv", new_csv)
        )
    )
    for _ in range(2):
        assert jobs.load_theme_seed(spark, data_dir, str(tmp_path / "out")).columns == [
            "theme",
            "theme_group",
        ]
        assert_same_rows(
            spark.table("staged.theme_groups"), [('Café, "noir" ', "Crime")]
        )
    assert_same_rows(jobs.load_theme_seed(spark, catalogue()), [])
