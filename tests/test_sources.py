"""Tests for CSV I/O, input resolution, uploads and scratch directories."""

import csv
from datetime import UTC, datetime
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from riskloom.errors import InputError, MissingColumnError, MissingInputError
from riskloom.jobs.loading import load_csv_inputs, load_uploads
from riskloom.jobs.scoring import fit_and_save, score_applications
from riskloom.plans.selections import csv_sink
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.inputs import Inputs, Locations, union_applications
from riskloom.sources.scratch import get_scratch_root
from riskloom.sources.tables import read_input
from tests.helpers import rows, table, write_tables
from tests.odd_tables import EDGE_CASE_STRINGS, UPLOAD_FILES


def _write_file(folder, name: str, content: str) -> str:
    (folder / name).write_text(content)
    return str(folder / name)


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    lines = [
        "a,b,c,d,e",
        'NA,1,TRUE,"say ""hi"", ok",',
        "1.5,null,false,7,n/a",
        ",-3,,#N/A,",
    ]
    df = read_csv(spark, _write_file(tmp_path, "in.csv", "\r\n".join(lines)))
    assert [dtype for _, dtype in df.dtypes] == [
        "double",
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    assert rows(df) == [
        (None, -3, None, None, None),
        (None, 1, True, 'say "hi", ok', None),
        (1.5, None, False, "7", None),
    ]


def test_schema_inference_detects_timestamps(spark, tmp_path):
    content = (
        "at,day,code\n2023-12-31 23:59:59+00:00,2024-02-29,2024-99-99\nNA,,2024-01-01\n"
    )
    df = read_csv(spark, _write_file(tmp_path, "in.csv", content))
    assert [dtype for _, dtype in df.dtypes] == ["timestamp", "timestamp", "string"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [value for value in EDGE_CASE_STRINGS if value not in ("", "NA")]
    strings += ['"', '""', " ", "\t", "a\r\nb", "end\r", "nul\0", "\0", '\\"']
    timestamp = datetime(2023, 4, 1, 13, 30, 0, 123456, UTC)
    records = [
        (s, 2**63 - 1 - i, (0.1 + 0.2) * 1e8**i, timestamp)
        for i, s in enumerate(strings)
    ]
    original = table(
        spark, records, 'text string, `a, "b"` long, ` c ` double, at timestamp'
    )
    write_csv(original.limit(1), str(tmp_path))
    write_csv(original.repartition(3), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), original.schema)) == rows(original)
    stdlib_values = []
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(newline="") as csv_file:
            stdlib_values += [record["text"] for record in csv.DictReader(csv_file)]
    assert sorted(stdlib_values) == sorted(strings)


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    df = read_csv(
        spark,
        _write_file(tmp_path, "in.csv", "n\n1\nmany\n"),
        StructType.fromDDL("n int"),
    )
    with pytest.raises(PySparkException, match="column n needs int values, not: many"):
        df.collect()


def test_read_csv_pads_short_records_and_preserves_quoted_newlines(spark, tmp_path):
    path = _write_file(
        tmp_path, "in.csv", 'n,text,x\n1,"two\nlines, ""quoted""",0.5\n2\n3,"c:\\"\n'
    )
    expected = [(1, 'two\nlines, "quoted"', 0.5), (2, None, None), (3, "c:\\", None)]
    assert rows(read_csv(spark, path)) == expected


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    path = _write_file(tmp_path, "in.csv", 'size,n,x\n5" disk,1\n"a,b,c"\n')
    assert rows(read_csv(spark, path)) == [('5" disk', 1, None), ("a,b,c", None, None)]


@pytest.mark.parametrize(
    ("records", "complaint"),
    [('1,"open\n2,x\n', "never closed"), ("1,x,\n", "more fields")],
)
def test_malformed_csv_error_includes_file_name(spark, tmp_path, records, complaint):
    # The second file is synthetic test data that is intentionally malformed.
    _write_file(tmp_path, "good.csv", 'n,text\n1,"two\nlines"\n')
    _write_file(tmp_path, "bad.csv", f"n,text\n{records}")
    with pytest.raises(InputError, match=f"bad.csv .*{complaint}"):
        read_csv(spark, str(tmp_path))


def test_csv_input_is_parsed_once(spark, tmp_path):
    path = _write_file(tmp_path, "test.csv", "sk_id_curr\n1\n")
    df = read_input(spark, path, "application_test")
    _write_file(tmp_path, "test.csv", "sk_id_curr\n2\n")
    assert rows(df) == [(1,)]
    assert all(name.endswith(".parquet") for name in df.inputFiles())


def test_csv_sink_preserves_null_like_strings(spark, tmp_path):
    records = list(enumerate(["None", "NA", "n/a", "", None, " "]))
    applications = table(spark, records, "sk_id_curr long, segment string")
    assert (
        rows(csv_sink(spark, write_tables(tmp_path, application_test=applications)))
        == records
    )


def test_csv_row_score_is_independent_of_other_rows(spark, tmp_path):
    segments = ["007", '"two\nlines"', "007", "retail"]
    records = [
        f"{n},{n // 2 % 2},{segments[n % 4]}" + f",{n}" * (n % 3 > 0) for n in range(12)
    ]
    train = _write_file(
        tmp_path, "train.csv", "\n".join(["sk_id_curr,target,segment,age", *records])
    )
    loans = _write_file(
        tmp_path, "loans.csv", "sk_id_bureau,sk_id_curr,kind\n1,1,01\n2,50,01\n3,2,car"
    )
    single_loan = _write_file(
        tmp_path, "own.csv", "sk_id_bureau,sk_id_curr,kind\n2,50,01"
    )
    statements = _write_file(tmp_path, "statements.csv", "sk_id_bureau,status\n1,OK\n2")
    fit_and_save(spark, train, loans, statements, f"{tmp_path}/models", folds=2, c=1.0)
    single_row = _write_file(
        tmp_path, "alone.csv", "sk_id_curr,segment,age\n50,007,2.5"
    )
    batch = _write_file(
        tmp_path, "both.csv", "sk_id_curr,segment,age\n50,007,2.5\n51,retail,3"
    )
    [single_result], [batch_result, _] = (
        rows(score_applications(spark, *inputs, statements, f"{tmp_path}/models"))
        for inputs in ((single_row, single_loan), (batch, loans))
    )
    assert single_result == batch_result and single_result[-1] == 0


def test_key_and_label_column_names_are_lowercased(spark, tmp_path):
    path = _write_file(tmp_path, "train.csv", "SK_ID_CURR,TARGET,AGE\n1,0,30\n")
    assert read_input(spark, path, "application_train").columns == [
        "sk_id_curr",
        "target",
        "AGE",
    ]


def test_read_input_supports_catalog_tables(spark):
    spark.range(3).toDF("sk_id_curr").createOrReplaceTempView("to_score")
    assert read_input(spark, "table:to_score", "application_test").count() == 3
    with pytest.raises(MissingColumnError, match="target"):
        read_input(spark, "table:to_score", "application_train")
    with pytest.raises(MissingInputError, match="no table elsewhere"):
        read_input(spark, "table:elsewhere", "application_test")


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="holds no application_train"):
        Inputs.from_folder(spark, str(tmp_path))


def test_union_casts_all_null_column_to_string(spark):
    train = table(
        spark, [(1, 0, "a", 1)], "sk_id_curr long, target int, c string, x long"
    )
    test = table(spark, [(2, None, 0.5)], "sk_id_curr long, c double, x double")
    actual = rows(union_applications(train, test))
    assert actual == [("test", 2, None, None, 0.5), ("train", 1, 0, "a", 1.0)]


def test_csv_load_validates_all_headers_before_writing(spark, tmp_path):
    contents = [
        "sk_id_curr,target\n1,0",
        "sk_id_curr,x\n2,NA",
        "sk_id_bureau,sk_id_curr\n5,1",
    ]
    paths = [
        _write_file(tmp_path, f"{i}.csv", content) for i, content in enumerate(contents)
    ]
    output = tmp_path / "loaded"
    with pytest.raises(MissingInputError, match="bureau_balance"):
        load_csv_inputs(spark, Locations(*paths, f"{tmp_path}/absent.csv"), str(output))
    with pytest.raises(MissingColumnError, match="sk_id_bureau"):
        load_csv_inputs(spark, Locations(*paths, paths[0]), str(output))
    assert not output.exists()
    totals = load_csv_inputs(spark, Locations(*paths, paths[2]), str(output))
    assert ("application_test", "x", 1, 0, 0.0) in rows(totals)
    assert rows(Inputs.from_folder(spark, str(output)).loans) == [(5, 1)]


def test_csv_load_does_not_overwrite_input(spark, tmp_path):
    (tmp_path / "bureau").mkdir()
    path = _write_file(
        tmp_path / "bureau", "all.csv", "sk_id_curr,sk_id_bureau,target\n1,2,0\n"
    )
    with pytest.raises(InputError, match="would overwrite"):
        load_csv_inputs(spark, Locations(path, path, path, path), f"file:{tmp_path}")


def test_every_uploaded_record_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    records = load_uploads(spark, f"{odd_dir}/application_csv.parquet", str(tmp_path))
    quarantine = rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert all(
        UPLOAD_FILES[file_id][line_no - 1] == text
        for file_id, line_no, text, _ in quarantine
    )
    assert {(file_id, reason) for file_id, _, _, reason in quarantine} == {
        (0, "the line breaks the quoting rule"),
        (0, "the line has more fields than the header"),
        (2, "the header lacks target,ext_source_3"),
        *((file_id, "the file has no well-formed header") for file_id in (4, 5, 6)),
        (7, "the header lacks sk_id_curr,target,ext_source_3"),
    }
    valid_header_count = 3
    rejected_count = sum(text != "" for _, _, text, _ in quarantine)
    nonempty_line_count = sum(bool(line) for upload in UPLOAD_FILES for line in upload)
    assert records.count() + rejected_count + valid_header_count == nonempty_line_count
    first_row = rows(records)[0]
    assert first_row == (
        0,
        2,
        1,
        0,
        0.5,
        25e3,
        2,
        True,
        "Everyday",
        "007",
        None,
        'say "hi", ok',
    )


def test_scratch_root_is_set_as_checkpoint_dir():
    context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(session) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
