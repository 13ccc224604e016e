"""Tests for CSV files, deliveries and submissions. All malformed input is synthetic."""

import csv
import io
import math
import random
from datetime import datetime

import pytest

from pricewright.drugs import DRUG_SPEC
from pricewright.sources.csv_files import (
    csv_scan,
    infer_types,
    scan_csv_as_strings,
    write_csv,
)
from pricewright.sources.csv_records import read_records
from pricewright.sources.csv_syntax import MISSING_MARKERS
from pricewright.sources.deliveries import check_deliveries, scan_deliveries
from pricewright.sources.submissions import csv_sink, read_submission
from pricewright.sources.tables import create_small_table
from pricewright.spec import MissingColumnError
from pricewright.workspace import ScratchSpace
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    " padded ",
    "#tag",
    '"',
    "é",
]


def write_text_file(tmp_path, text):
    path = tmp_path / "input.csv"
    path.write_bytes(text.encode())
    return str(path)


def delivered(spark, *texts):
    rows = (
        (delivery_id, datetime(2024, 1, 1), text)
        for delivery_id, text in enumerate(texts)
    )
    return create_small_table(
        spark, rows, "delivery_id bigint, sent_at timestamp_ntz, csv_text string"
    )


def test_special_characters_round_trip(spark, tmp_path):
    df = create_small_table(
        spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1]), "a string, b string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(csv_scan(spark, str(tmp_path / "out")).rows, df)


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    return session


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a,b\n1,x\r\n2,NA\r\n3,z\n", ["x", None, "z"]),
        ("a,b\r\n1,x\n2,y\n3,z\r\n4,w\r\n", ["x", "y", "z", "w"]),
        (
            '\r\n\na,b\n1,5" tube\n2,"x\r\n\ny"\r\n3,lone\rcr',
            ['5" tube', "x\r\n\ny", "lone\rcr"],
        ),
    ],
)
def test_reads_mixed_line_endings(spark, tmp_path, text, expected):
    scan = csv_scan(spark, write_text_file(tmp_path, text), {"a": "int", "b": "string"})
    assert_same_rows(scan.rows, list(enumerate(expected, start=1)))
    assert scan.rejected.isEmpty()


def test_headers_are_resolved_per_file(spark, tmp_path):
    for i, text in enumerate(["a,b\n1,x\n", '"b",c,a\r\ny,more,2\r\n', "", "a,b"]):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert_same_rows(
        csv_scan(spark, str(tmp_path)).rows, [(1.0, "x", None), (2.0, "y", "more")]
    )
    with pytest.raises(MissingColumnError, match="lacks the column.*c"):
        csv_scan(spark, str(tmp_path), {"c": "string"})


def test_multi_split_read_matches_python_csv_module(spark, tmp_path):
    rng, buffer = random.Random(5), io.StringIO()
    fields = [*EDGE_CASE_TEXTS, '\n",\n"', 'a,b\n"x",y\n', "\n\n"]
    records = [["a", "b", "c"], *(rng.choices(fields, k=3) for _ in range(300))]
    records[100][1] = "longer than, several\nsplits " * 100
    for i, record in enumerate(records):
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(record)
        buffer.write('stray " quote,2,3\n' if i % 7 == 3 else "")
    session = session_with_split_size(spark, 700)
    path = write_text_file(tmp_path, buffer.getvalue())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    with ScratchSpace(session, "test") as scratch:
        assert (
            read_records(session, path, scratch)
            .select("position.split")
            .distinct()
            .count()
            > 10
        )
    expected = list(map(tuple, csv.reader(io.StringIO(buffer.getvalue(), newline=""))))
    assert_same_rows(scan_csv_as_strings(session, path).rows, expected[1:])


def test_unterminated_quote_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        csv_scan(spark, write_text_file(tmp_path, 'a,b\n1,"x\n2,y\n'))


@pytest.mark.parametrize("split_bytes", [2**20, 10])
def test_resolves_columns_by_name_and_rejects_records_with_extra_fields(
    spark, tmp_path, split_bytes
):
    lines = [
        "\N{BYTE ORDER MARK}extra,price,name",
        "x,1.5,a",
        "",
        "x,NA,None",
        "x,oops, ",
        "x,2",
        "x,3,b,",
    ]
    path = write_text_file(tmp_path, "\r\n".join(lines))
    session = session_with_split_size(spark, split_bytes)
    scan = csv_scan(session, path, {"name": "string", "price": "double"})
    assert_same_rows(scan.rows, [("a", 1.5), (None, None), (" ", None), (None, 2.0)])
    assert_same_rows(scan.rejected, [(path, "too_many_fields", "x,3,b,")])


def test_missing_column_raises(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="input.csv lacks the column.*price"):
        csv_scan(
            spark,
            write_text_file(tmp_path, "name,Price\na,1\n"),
            {"name": "string", "price": "double"},
        )


def test_type_inference_uses_all_records(spark, tmp_path):
    path = write_text_file(
        tmp_path, "n,rate,blank,none\n-1.5e3,65,1,NA\n.5,65%, ,\n-inf,30,2,null\n"
    )
    expected = [
        ("n", "number", 0),
        ("rate", "text", 0),
        ("blank", "text", 0),
        ("none", "empty", 3),
    ]
    assert_same_rows(
        infer_types(scan_csv_as_strings(spark, path).rows).drop("n_rows"), expected
    )
    assert_same_rows(
        csv_scan(spark, path).rows.select("n"), [(-1500.0,), (0.5,), (-math.inf,)]
    )


def test_delivery_parsing_matches_python_csv_module(spark):
    rng, texts, expected = random.Random(3), [], []
    for delivery_id in range(60):
        header = rng.sample(["a", "b", "c", "odd, name"], 4)
        records = [
            rng.choices(
                [*EDGE_CASE_TEXTS, *MISSING_MARKERS[:3]], k=rng.choice([1, 4, 4, 4, 5])
            )
            for _ in range(rng.randrange(6))
        ]
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [[], header, [], *records]
        )
        texts.append(
            rng.choice(["", "\N{BYTE ORDER MARK}"])
            + buffer.getvalue().removesuffix(line_ending)
        )
        for record in records:
            fields = {
                name: value
                for name, value in zip(header, record)
                if value not in MISSING_MARKERS
            }
            if len(record) <= len(header):
                expected.append((delivery_id, fields.get("b"), fields.get("a")))
    assert_same_rows(
        scan_deliveries(delivered(spark, *texts), ["b", "a"]).rows.drop("sent_at"),
        expected,
    )


def test_preserves_large_field_and_unescaped_quote(spark):
    text = 'a,b\n"' + '"",\n' * 200_000 + '",5" tube\nnext,row\n'
    df = scan_deliveries(delivered(spark, text), ["a", "b"]).rows.select("a", "b")
    assert_same_rows(df, [('",\n' * 200_000, '5" tube'), ("next", "row")])


def test_invalid_files_and_records_are_reported(spark):
    deliveries = delivered(
        spark, None, "\n\n", "B,a,z,z\n1\n", "a,b\n1,2,3\n1,2\n1\n", "a,b"
    )
    assert_same_rows(
        scan_deliveries(deliveries, ["b", "a"]).rejected.drop("record"),
        [(0, "empty"), (1, "empty"), (2, "missing_columns"), (3, "too_many_fields")],
    )
    assert_same_rows(
        check_deliveries(deliveries, ["b", "a"]),
        [
            (0, "empty", "a,b", "", 0, 0, 0),
            (1, "empty", "a,b", "", 0, 0, 0),
            (2, "missing_columns", "b", "B,z", 1, 1, 0),
            (3, "ok", "", "", 3, 1, 1),
            (4, "ok", "", "", 0, 0, 0),
        ],
    )


def test_submission_round_trip_is_lossless(spark, tmp_path):
    prices = [(text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS] + [
        ("NA", -1e-300),
        ("", 0.0),
        ("x", None),
    ]
    df = create_small_table(
        spark, [*prices, ("x", math.nan)], "drug_id string, price double"
    )
    csv_sink(df, DRUG_SPEC, str(tmp_path), "latest")
    actual = read_submission(spark, DRUG_SPEC, str(tmp_path), "latest").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        [*prices, ("x", None)], key=repr
    )
    part_files = list((tmp_path / "submission_latest").glob("*.csv"))
    assert part_files and all(
        part.read_text().startswith("drug_id,price\n") for part in part_files
    )


def test_rerun_overwrites_only_target_version(spark, tmp_path):
    for version, price in [("a", 1.0), ("b", 2.0), ("a", 3.0)]:
        df = create_small_table(spark, [("x", price)], "drug_id string, price double")
        csv_sink(df, DRUG_SPEC, str(tmp_path), version)
    assert read_submission(spark, DRUG_SPEC, str(tmp_path), "a").collect() == [
        ("x", 3.0)
    ]
    assert read_submission(spark, DRUG_SPEC, str(tmp_path), "b").collect() == [
        ("x", 2.0)
    ]


def test_previous_submission_is_kept_on_failure_and_archived_on_overwrite(
    spark, tmp_path
):
    def write_submission(price_expr):
        df = spark.range(1).selectExpr("'x' AS drug_id", f"{price_expr} AS price")
        csv_sink(df, DRUG_SPEC, str(tmp_path), "latest")

    write_submission("1.5")
    with pytest.raises(Exception, match="stopped half way"):
        write_submission("if(id = 0, raise_error('stopped half way'), 0)")
    assert read_submission(spark, DRUG_SPEC, str(tmp_path), "latest").collect() == [
        ("x", 1.5)
    ]
    write_submission("2.5")
    assert any(
        "x,1.5" in part.read_text() for part in tmp_path.glob("_replaced/*/*.csv")
    )


def test_rejects_path_traversal_in_version_name(spark, tmp_path):
    df = create_small_table(spark, [("x", 1.0)], "drug_id string, price double")
    with pytest.raises(ValueError, match="a version is named"):
        csv_sink(df, DRUG_SPEC, str(tmp_path), "latest/..")
