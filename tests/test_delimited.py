"""Tests for consistent lookup file parsing and splittable CSV deliveries."""

from itertools import cycle, product

import pyarrow.parquet as pq
import pytest

from loanloom.errors import CheckError, InputError
from loanloom.operators.lookups import CODE_LOOKUPS
from loanloom.runtime import filesystem
from loanloom.runtime.session import run_together, session_settings
from loanloom.sinks import csv_parts
from loanloom.sinks.files import write_code_table, write_csv
from loanloom.sources.delimited import read_code_table, read_delivery
from loanloom.sources.lookup_files import KEY_COLUMNS, check_headers, load_entries
from tests.rows import JAN, create_df, table, to_sorted_tuples

# Synthetic edge-case values and deliberately malformed lines.
SPECIAL_CHARS = ["\n", "\r", '"', "\\", ",", " ", "n", "\N{SYMBOL FOR ESCAPE}"]
EDGE_CASE_ROWS = [
    *enumerate(["".join(chars) for chars in product(SPECIAL_CHARS, repeat=3)] + [None])
]
CSV_LINES = [
    'source_account_status_code,"a \\"b\\"",source_account_status',
    "1,,Fine",
    '8,,"never closed',
    "",
    "9",
    '10,x,"Paid, early",surplus',
]
LINE_ENDINGS = [("\n",), ("\r\n",), ("\r\n", "\n"), ("\n", "\r\n")]


def content(ends):
    return "".join(line + ending for line, ending in zip(CSV_LINES, cycle(ends)))


@pytest.mark.parametrize("ends", LINE_ENDINGS)
def test_line_endings_and_unclosed_quote_do_not_drop_rows(spark, tmp_path, ends):
    (tmp_path / "lookup").write_bytes(content(ends).encode())
    lookup_df = read_code_table(spark, str(tmp_path / "lookup"))
    assert lookup_df.columns[1] == 'a "b"'
    assert to_sorted_tuples(lookup_df) == [
        ("1", None, "Fine"),
        ("10", "x", "Paid, early"),
        ("8", None, '"never closed'),
        ("9", None, None),
    ]


def test_read_code_table_matches_load_entries_for_usable_files(
    spark, small_dir, tmp_path
):
    file_rows = pq.read_table(f"{small_dir}/lookup_files.parquet").to_pylist()
    file_rows = [tuple(file.values()) for file in file_rows]
    line_ending_cases = enumerate(map(content, LINE_ENDINGS), -len(LINE_ENDINGS))
    file_rows += [
        (file_id, "source_account_status_lookup", JAN, text)
        for file_id, text in line_ending_cases
    ]
    files_df = table(spark, "lookup_files", file_rows)
    usable_ids = {
        file_id
        for (file_id,) in to_sorted_tuples(
            check_headers(files_df).where("usable"), "file_id"
        )
    }
    loaded_rows = load_entries(files_df).collect()

    def assert_readers_match(file_id, lookup_name, _, text):
        (lookup,) = (lookup for lookup in CODE_LOOKUPS if lookup.name == lookup_name)
        column_map = {name: KEY_COLUMNS[key] for name, key in lookup.keys.items()}
        column_map[lookup.payload[0]] = "payload"
        (tmp_path / f"file{file_id}").write_bytes(text.encode())
        lookup_df = read_code_table(spark, str(tmp_path / f"file{file_id}"))
        row_dicts = (
            dict(zip(map(str.lower, lookup_df.columns), row))
            for row in lookup_df.collect()
        )
        assert [[row.get(name) for name in column_map] for row in row_dicts] == [
            [row[column] for column in column_map.values()]
            for row in loaded_rows
            if row.file_id == file_id
        ]

    assert len(usable_ids) > len(LINE_ENDINGS)
    run_together(
        spark,
        (
            lambda file=file: assert_readers_match(*file)
            for file in file_rows
            if file[0] in usable_ids
        ),
    )


def test_rejects_lookup_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("code,text\n1,a\n")
    (tmp_path / "other.csv").write_text("text,code\nb,2\n")
    with pytest.raises(InputError, match="different headers"):
        read_code_table(spark, str(tmp_path))


def test_lookup_round_trip_preserves_special_characters(spark, tmp_path):
    lookup_df = create_df(
        spark,
        "code string, text string",
        ((str(n), text) for n, text in EDGE_CASE_ROWS),
    )
    write_code_table(lookup_df, str(tmp_path / "lookup"))
    assert to_sorted_tuples(
        read_code_table(spark, str(tmp_path / "lookup"))
    ) == to_sorted_tuples(lookup_df)


def test_delivery_is_splittable_and_preserves_special_characters(spark, tmp_path):
    schema = "n int, text string"
    rows = [*EDGE_CASE_ROWS, (1_000, "")]
    write_csv(create_df(spark, schema, rows), str(tmp_path / "delivery"), files=2)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        delivery_df = read_delivery(spark, str(tmp_path / "delivery"), schema)
        assert delivery_df.selectExpr("spark_partition_id()").distinct().count() > 8
        assert to_sorted_tuples(delivery_df) == rows


@pytest.mark.parametrize(("count", "files"), [(500, 1), (500, 2), (500, 9), (1, 2)])
def test_file_count_does_not_limit_write_parallelism(
    spark, tmp_path, stage_widths, count, files
):
    output_dir = tmp_path / "100% a delivery"
    for _ in range(2):
        assert (
            write_csv(spark.range(count, numPartitions=6), str(output_dir), files)
            == count
        )
    assert 6 in stage_widths() and files not in stage_widths()
    lines_per_file = [
        file.read_text().splitlines() for file in output_dir.glob("*.csv")
    ]
    assert [header for header, *_ in lines_per_file] == ["id"] * files
    assert sorted(int(line) for _, *body in lines_per_file for line in body) == [
        *range(count)
    ]
    assert (output_dir / "_SUCCESS").exists()


def test_conflicting_task_writes_leave_no_success_marker(spark, tmp_path, monkeypatch):
    original_pieces = csv_parts._pieces
    monkeypatch.setattr(
        csv_parts,
        "_pieces",
        lambda *args: [(*p[:4], 3) for p in original_pieces(*args)],
    )
    with pytest.raises(CheckError, match="share a file"):
        write_csv(
            spark.range(500, numPartitions=6), str(tmp_path / "delivery"), files=2
        )
    assert not (tmp_path / "delivery" / "_SUCCESS").exists()


@pytest.mark.usefixtures("any_ansi_mode")
def test_high_precision_decimals_round_trip_without_trailing_zeros(spark, tmp_path):
    plain_decimals = ["0", "100", "-0.5", "40420.96", "9" * 28 + "." + "9" * 10]
    text_df = create_df(
        spark,
        "n int, text string",
        enumerate([*plain_decimals, "1E-10", "-1E-7", None]),
    )
    amounts_df = text_df.selectExpr("n", "cast(text as decimal(38,10)) as amount")
    write_csv(amounts_df, str(tmp_path / "delivery"))
    written = dict(
        to_sorted_tuples(
            read_delivery(spark, str(tmp_path / "delivery"), "n int, amount string")
        )
    )
    assert [written[n] for n in range(len(plain_decimals))] == plain_decimals
    delivery_df = read_delivery(
        spark, str(tmp_path / "delivery"), "n int, amount decimal(38,10)"
    )
    assert to_sorted_tuples(delivery_df) == to_sorted_tuples(amounts_df)


def test_writes_requested_file_count_on_unmounted_filesystem(spark, tmp_path):
    with session_settings(
        spark, {"fs.viewfs.mounttable.store.link./out": tmp_path.as_uri()}
    ):
        assert write_csv(spark.range(50), "viewfs://store/out/delivery", files=2) == 50
    assert len([*tmp_path.glob("delivery/*.csv")]) == 2
    delivery_df = read_delivery(spark, str(tmp_path / "delivery"), "id bigint")
    assert to_sorted_tuples(delivery_df) == to_sorted_tuples(spark.range(50))


def test_write_through_viewfs_mount_table_preserves_parallelism(
    spark, tmp_path, stage_widths
):
    with session_settings(
        spark, {"fs.viewfs.mounttable.linked.link./out": tmp_path.as_uri()}
    ):
        assert (
            write_csv(
                spark.range(50, numPartitions=6), "viewfs://linked/out/delivery", 2
            )
            == 50
        )
    assert 6 in stage_widths() and 2 not in stage_widths()
    assert len([*tmp_path.glob("delivery/*.csv")]) == 2
    delivery_df = read_delivery(spark, str(tmp_path / "delivery"), "id bigint")
    assert to_sorted_tuples(delivery_df) == to_sorted_tuples(spark.range(50))


def test_large_part_file_is_copied_in_parallel(
    spark, tmp_path, stage_widths, monkeypatch
):
    monkeypatch.setattr(csv_parts, "_PIECE_BYTES", 101)
    df = spark.range(100, 400, numPartitions=1)
    write_csv(df, str(tmp_path / "delivery"), files=2)
    assert max(stage_widths()) == 12
    assert to_sorted_tuples(
        read_delivery(spark, str(tmp_path / "delivery"), "id bigint")
    ) == to_sorted_tuples(df)


@pytest.fixture
def unmounted(monkeypatch):
    monkeypatch.setattr(filesystem, "mounted", lambda *_: None)


@pytest.fixture
def joining_store(spark, unmounted):
    """Use Hadoop's local filesystem without checksums, which supports concat like HDFS."""
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.usefixtures("joining_store")
@pytest.mark.parametrize(("count", "files"), [(500, 2), (500, 9), (1, 2)])
def test_filesystem_concat_merges_all_task_outputs(
    spark, tmp_path, stage_widths, count, files
):
    output_dir = tmp_path / "100% a delivery"
    for _ in range(2):
        assert (
            write_csv(spark.range(count, numPartitions=6), str(output_dir), files)
            == count
        )
    assert 6 in stage_widths() and files not in stage_widths()
    lines_per_file = [
        file.read_text().splitlines() for file in output_dir.glob("part-*.csv")
    ]
    assert [header for header, *_ in lines_per_file] == ["id"] * files
    assert sorted(int(line) for _, *body in lines_per_file for line in body) == [
        *range(count)
    ]
    assert [file.name for file in output_dir.glob("_*")] == ["_SUCCESS"]


@pytest.mark.parametrize("store", ["joining_store", "unmounted"])
@pytest.mark.parametrize(
    ("rows", "made"), [([*EDGE_CASE_ROWS, (1_000, "")], 2), ([], 1)]
)
def test_values_and_column_names_round_trip_on_each_filesystem(
    spark, tmp_path, request, store, rows, made
):
    request.getfixturevalue(store)
    column_name = ' té, "xt" '
    output_dir = tmp_path / "delivery"
    df = create_df(spark, "n int, text string", rows).toDF("n", column_name)
    assert write_csv(df, str(output_dir), files=2) == len(rows)
    assert len([*output_dir.glob("*.csv")]) == made
    assert (
        to_sorted_tuples(
            read_delivery(spark, str(output_dir), f"n int, `{column_name}` string")
        )
        == rows
    )


@pytest.mark.usefixtures("joining_store")
def test_failed_concat_leaves_no_success_marker(spark, tmp_path, monkeypatch):
    def fail_concat(*_):
        raise OSError("refused")

    monkeypatch.setattr(filesystem, "concatenate", fail_concat)
    with pytest.raises(OSError, match="refused"):
        write_csv(spark.range(50), str(tmp_path / "delivery"), files=2)
    assert not (tmp_path / "delivery" / "_SUCCESS").exists()
