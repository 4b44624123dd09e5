"""Round-trip tests for delimited files and a database embedded in the test JVM."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.types import DecimalType

from starload.operators.relational import literal_table
from starload.plans.incremental import refresh
from starload.plans.model import STAR
from starload.sources import delimited
from starload.sources.delimited import ingest_delimited, write_delimited
from starload.sources.operational import SourceError, Sources
from starload.sources.schemas import INT, TEXT, TIME
from starload.sources.tables import Table
from tests.support import assert_rows, assert_same_table, sorted_rows


def test_delimited_round_trip(spark, odd_folder, warehouse, tmp_path):
    for name in ("operadores_cortes", "byte_gprs_sv"):
        df = Sources.open(spark, odd_folder).table(name)
        write_delimited(df, str(tmp_path / name), records_per_file=100)
        table = Table(name, {field.name: field.dataType for field in df.schema})
        assert_same_table(
            ingest_delimited(warehouse, table, str(tmp_path / name)), df.toArrow()
        )


def test_round_trip_preserves_special_characters(spark, warehouse, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\r",
        "\n",
        "\r\n",
        "\\",
        '\\"',
        "#",
        "\0",
        "a\0",
    ]
    texts += [
        "\uffff",
        "a\uffffb",
        ",\uffff\n",
        "\ufeff",
        ' "a"',
        '"a" ',
        "null",
        "\\N",
    ]
    table = Table("texts", {"before": TEXT, "number": INT, "after": TEXT})
    df = literal_table(spark, [(text, 1, text) for text in texts], table.schema)
    write_delimited(df, str(tmp_path / "dump"))
    assert_same_table(
        ingest_delimited(warehouse, table, str(tmp_path / "dump")), df.toArrow()
    )


def test_malformed_records_are_quarantined_intact(warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = ["a,12-", '"two\nlines",x', "too,1,many", "too few"]
    lines = ["name,amount", ",1", *malformed, '"",', "last,2"]
    (tmp_path / "dump.csv").write_text("\n".join(lines) + "\n")
    table = Table("amounts", {"name": TEXT, "amount": INT})
    ingested_df = ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert sorted_rows(ingested_df) == [("", None), ("last", 2), (None, 1)]
    assert sorted_rows(warehouse.read(table.rejects), "record") == sorted(
        zip(malformed)
    )


def test_values_altered_by_casting_are_quarantined(warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = ['"12,50",', "1.239,", '"1.239",', "1e9,", ",2024", ",2024-01-02 03:04"]
    malformed += ["1,,", "1,,7"]
    lines = ["amount,time", "1.230,2024-01-02 03:04:05", *malformed]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    table = Table("amounts", {"amount": DecimalType(12, 2), "time": TIME})
    ingested_df = ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert sorted_rows(ingested_df) == [
        (Decimal("1.23"), datetime(2024, 1, 2, 3, 4, 5))
    ]
    assert sorted_rows(warehouse.read(table.rejects), "record") == sorted(
        zip(malformed)
    )


def test_malformed_records_in_large_file_are_quarantined_intact(warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = [f"{'x' * 50},{number}-" for number in range(60_000)]
    (tmp_path / "dump.csv").write_text("\n".join(["name,amount", *malformed]))
    table = Table("amounts", {"name": TEXT, "amount": INT})
    ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert_rows(sorted_rows(warehouse.read(table.rejects), "record"), zip(malformed))


def test_records_can_span_input_splits(spark, warehouse, tmp_path, settings):
    rng = Random(0)
    texts = ["".join(rng.choices('ab,"\n', k=rng.randrange(12))) for _ in range(400)]
    texts += (
        ["plain"] * 200 + ["many lines\n" * 400, "one line " * 400] + ["plain"] * 200
    )
    table = Table("texts", {"before": TEXT, "number": INT, "after": TEXT})
    df = literal_table(
        spark, [(text, n, text) for n, text in enumerate(texts)], table.schema
    )
    write_delimited(df.coalesce(1), str(tmp_path / "dump"))
    settings("spark.sql.files.maxPartitionBytes", 1000)
    assert_same_table(
        ingest_delimited(warehouse, table, str(tmp_path / "dump")), df.toArrow()
    )


def test_large_input_split_is_read_in_bounded_chunks(spark, warehouse, tmp_path):
    # Counting the header, the three-line record starts on the last line of the first chunk.
    lines = ["name,amount", *["plain,1"] * (2**16 - 2), '"one\ntwo\nthree",2', "last,3"]
    path = tmp_path / "dump.csv"
    path.write_text("\n".join(lines))
    chunk_sizes_df = delimited._read_lines(spark, str(path)).groupBy("split").count()
    assert sorted_rows(chunk_sizes_df, "count") == [(3,), (2**16,)]
    ingested_df = ingest_delimited(
        warehouse, Table("amounts", {"name": TEXT, "amount": INT}), str(path)
    )
    expected = [("last", 3, 1), ("one\ntwo\nthree", 2, 1), ("plain", 1, 2**16 - 2)]
    assert sorted_rows(ingested_df.groupBy("name", "amount").count()) == expected


def test_stray_quote_does_not_corrupt_other_records(warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = ['"closed"early,2', '"never closed,4', "and on"]
    lines = ["name,amount", '5" disk,1', malformed[0], "", "sound,3", *malformed[1:]]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    table = Table("amounts", {"name": TEXT, "amount": INT})
    ingested_df = ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert sorted_rows(ingested_df) == [('5" disk', 1), ("sound", 3)]
    assert sorted_rows(warehouse.read(table.rejects), "record") == sorted(
        zip(malformed)
    )


@pytest.mark.parametrize("split_bytes", [500, 1 << 20])
def test_records_after_unclosed_quote_are_ingested(
    warehouse, tmp_path, settings, split_bytes
):
    # The malformed line is synthetic test data.
    malformed = '"never closed,4'
    valid_rows = [(f"item {number}", number) for number in range(200)]
    lines = [
        "name,amount",
        '"two\nlines",1',
        malformed,
        *(f"{name},{n}" for name, n in valid_rows),
    ]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    table = Table("amounts", {"name": TEXT, "amount": INT})
    ingested_df = ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert sorted(map(tuple, ingested_df.collect())) == sorted(
        [("two\nlines", 1), *valid_rows]
    )
    assert sorted_rows(warehouse.read(table.rejects), "record") == [(malformed,)]


@pytest.mark.parametrize("split_bytes, line_end", [(700, "\n"), (1 << 20, "\r\n")])
def test_later_quoted_field_does_not_close_stray_quote(
    warehouse, tmp_path, settings, split_bytes, line_end
):
    # The malformed lines are synthetic test data.
    malformed = ['"never closed,4', '"nor this,5']
    valid_rows = [(f"item {n}", n) for n in range(1000)]
    lines = [
        "name,amount",
        malformed[0],
        *(f"{name},{n}" for name, n in valid_rows),
        '"a, b",1',
    ]
    lines += [malformed[1], '"two\r\nlines","2"', "last,3", ""]
    (tmp_path / "dump.csv").write_bytes(line_end.join(lines).encode())
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    table = Table("amounts", {"name": TEXT, "amount": INT})
    ingested_df = ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert sorted_rows(ingested_df) == sorted(
        [*valid_rows, ("a, b", 1), ("two\r\nlines", 2), ("last", 3)]
    )
    assert sorted_rows(warehouse.read(table.rejects), "record") == sorted(
        zip(malformed)
    )


def test_rejects_file_with_mismatched_header(warehouse, tmp_path):
    (tmp_path / "dump.csv").write_text("second,first\na,b\n")
    table = Table("pairs", {"first": TEXT, "second": TEXT})
    with pytest.raises(SourceError, match="header"):
        ingest_delimited(warehouse, table, str(tmp_path / "dump.csv"))
    assert not warehouse.holds(table)
