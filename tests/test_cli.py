"""End-to-end CLI tests, including CSV inputs with uppercase headers."""

import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.sources.inputs import INPUT_NAMES
from riskloom.sources.versioned import VersionedTable

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("csv")
    for name in INPUT_NAMES:
        source = pd.read_parquet(
            f"{small_dir}/{name}.parquet", dtype_backend="numpy_nullable"
        )
        source.rename(columns=str.upper).to_csv(
            output_dir / f"{name}.csv", index=False, na_rep="NA"
        )
    return str(output_dir)


def _run_cli(command: str) -> None:
    assert main(command.split()) == 0


def _read_csv_output(output_dir) -> pd.DataFrame:
    return (
        pd.concat(map(pd.read_csv, output_dir.glob("*.csv")))
        .set_index("sk_id_curr")
        .sort_index()
    )


def test_training_from_csv_matches_training_from_parquet(
    small_dir, csv_dir, tmp_path, capsys
):
    _run_cli(f"train --data {small_dir} --output {tmp_path} --folds 3 --set c=0.5")
    expected = _read_csv_output(tmp_path / "logreg_combined")
    _run_cli(f"train --data {csv_dir} --output {tmp_path} --folds 3 --set c=0.5")
    pd.testing.assert_frame_equal(
        _read_csv_output(tmp_path / "logreg_combined"), expected, rtol=1e-9
    )
    stdout = capsys.readouterr().out
    assert "overall" in stdout and "preprocessed" in stdout


def test_fit_then_score(small_dir, tmp_path):
    _run_cli(
        f"fit --data {small_dir} --output {tmp_path}/models --model-type lgb --set rounds=1"
    )
    _run_cli(f"score --data {small_dir} --output {tmp_path} --models {tmp_path}/models")
    assert _read_csv_output(tmp_path / "predictions").target.between(0, 1).sum() == 30
    path_args = f"--output {tmp_path}/stored --models {tmp_path}/models"
    _run_cli(f"refresh-predictions --data {small_dir} {path_args} --label spring")
    assert (tmp_path / "stored/predictions/manifests/0000000001.spring.json").exists()


def test_training_on_short_records_and_quoted_line_breaks(tmp_path):
    train = [
        f'{n},{n // 2 % 2},"two\nlines"' if n % 3 else f"{n},{n % 2}" for n in range(12)
    ]
    contents = [
        "\n".join(["sk_id_curr,target,segment", *train]),
        'sk_id_curr,segment\n20,"two\nlines"\n21',
        "sk_id_bureau,sk_id_curr,amount\n1,20\n2,3,5.5",
        "sk_id_bureau,status\n1\n2,OK",
    ]
    for name, content in zip(INPUT_NAMES, contents):
        (tmp_path / f"{name}.csv").write_text(content)
    _run_cli(f"train --data {tmp_path} --output {tmp_path}/out --folds 2")
    assert _read_csv_output(tmp_path / "out/logreg_combined").index.tolist() == [20, 21]


def test_history_density_for_single_feature(small_dir, tmp_path, capsys):
    command = f"history-density --data {small_dir} --output {tmp_path} --feature"
    _run_cli(f"{command} bureau_amount_mean")
    assert len(pd.read_parquet(tmp_path / "history_densities")) == 400
    [summary] = pd.read_parquet(tmp_path / "history_summary").itertuples()
    assert (
        abs(summary.corr) < 1
        and min(summary.median_repaid, summary.median_not_repaid) > 0
    )
    assert main(f"{command} bureau_colour_mean".split()) == 2
    assert "bureau_colour_mean" in capsys.readouterr().err


def test_analysis_commands_accept_csv_input(csv_dir, tmp_path):
    _run_cli(f"density --train {csv_dir}/application_train.csv --output {tmp_path}")
    _run_cli(f"correlations --data {csv_dir} --output {tmp_path}")
    assert len(pd.read_parquet(tmp_path / "class_density")) == 400
    assert len(pd.read_parquet(tmp_path / "correlation_matrix")) == 121


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("features", "feature_table/split=test"),
        ("load-uploads", "quarantine"),
        ("class-summary --feature car_age", "class_summary"),
        ("apply-changes --label spring", "profiles/manifests/0000000001.spring.json"),
        ("add-statements --label spring", "features/manifests/0000000000.spring.json"),
        ("resume --folds 2", "logreg_combined"),
    ],
)
def test_commands_write_expected_output(small_dir, tmp_path, command, written):
    _run_cli(f"{command} --data {small_dir} --output {tmp_path}")
    assert (tmp_path / written).exists()


def test_load_csv_then_export_features(csv_dir, tmp_path):
    _run_cli(f"load-csv --data {csv_dir} --output {tmp_path}/typed")
    _run_cli(f"export-features --data {tmp_path}/typed --output {tmp_path}")
    exported = _read_csv_output(tmp_path / "test_bureau_raw")
    assert len(exported) == 30 and "target" not in exported
    assert "client_bureau_balance_BALANCE_mean_max" in exported


def test_query_by_name(small_dir, tmp_path):
    _run_cli(f"query kfold_assign --data {small_dir} --output {tmp_path}")
    assert (
        pd.read_parquet(tmp_path / "kfold_assign").fold.value_counts().tolist()
        == [30] * 5
    )


def test_stream_reads_input_directory(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/application_train.parquet").write.parquet(
        f"{tmp_path}/in"
    )
    schema = "target int, ext_source_2 double"
    command = (
        f"stream correlations --inbox {tmp_path}/in --output {tmp_path}/job --schema"
    )
    assert main([*command.split(), schema]) == 0
    assert VersionedTable(spark, f"{tmp_path}/job/result").read().first().corr < 0


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("train", "say where application_train is"),
        ("correlations --train absent.csv", "no file or folder absent.csv"),
        (
            "fit --train a --loans b --statements c --set depth=3",
            "logreg has no setting depth",
        ),
    ],
)
def test_input_errors_are_reported_on_stderr(tmp_path, capsys, command, message):
    assert main([*command.split(), "--output", str(tmp_path)]) == 2
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
