"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError
from riskloom.incremental.loan_book import BorrowerProfiles
from riskloom.incremental.predictions import PredictionStore
from riskloom.jobs import analysis, features, loading, scoring, training
from riskloom.jobs.resumable import ResumableTraining
from riskloom.models.learners import LEARNERS, learner_for
from riskloom.operators.importance import CHARTED
from riskloom.operators.profiles import numeric_profile
from riskloom.plans.catalog import all_queries
from riskloom.schema import (
    APPLICANT_ID,
    BENCHMARK_SCORE,
    DEFAULT_FOLDS,
    LOAN_CHANGES,
    LOANS,
    STATEMENTS,
    TEST,
    TRAIN,
    UPLOADS,
)
from riskloom.session import get_or_create_session
from riskloom.sources.csv_files import write_csv
from riskloom.sources.inputs import INPUT_NAMES, Inputs, Locations
from riskloom.sources.tables import resolve_table_path, read_input, write_table
from riskloom.streaming import applications, loan_changes, statements, uploads
from riskloom.streaming.job import StreamJob

_TABLE_OPTIONS = {
    TRAIN: "--train",
    TEST: "--test",
    LOANS: "--loans",
    STATEMENTS: "--statements",
    LOAN_CHANGES: "--changes",
    UPLOADS: "--uploads",
}

# Maps each streaming job name to its factory and the static tables it requires.
_STREAMS: dict[str, tuple[Callable[..., StreamJob], tuple[str, ...]]] = {
    "uploads": (uploads.UploadStream, ()),
    "loan-profiles": (statements.LoanProfileStream, ()),
    "client-profiles": (statements.ClientProfileStream, (LOANS,)),
    "status-by-month": (statements.StatusByMonthStream, ()),
    "loan-categories": (loan_changes.LoanCategoryStream, (LOANS,)),
    "correlations": (applications.CorrelationStream, ()),
    "scoring": (applications.ScoringStream, (LOANS, STATEMENTS)),
}


class _Commands:
    """Subcommand handlers. The first line of each method's docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.output = options.output

    def train(self) -> None:
        """Cross-validate one type of model and write predictions, metrics and importances."""
        report = training.train_and_score(
            self.spark, self._inputs(), self.output, **self._model()
        )
        _show(report.shapes)
        _show(report.metrics.orderBy("fold"))
        if report.importances is not None:
            _show(report.importances.orderBy("feature_rank").limit(CHARTED))

    def resume(self) -> None:
        """Cross-validate fold by fold, continuing whatever the output folder already holds."""
        options = self.options
        learner = learner_for(options.model_type, **dict(options.set))
        job = ResumableTraining(
            self.spark, self._inputs(), self.output, learner, options.folds
        )
        job.run(options.max_folds)
        if job.is_finished():
            _show(job.metrics().orderBy("fold"))

    def fit(self) -> None:
        """Fit the fold models and save everything that scoring needs."""
        locations = map(self._location, (TRAIN, LOANS, STATEMENTS))
        scoring.fit_and_save(self.spark, *locations, self.output, **self._model())

    def score(self) -> None:
        """Score applications with saved models and write the result as CSV."""
        locations = map(self._location, (TEST, LOANS, STATEMENTS))
        scores = scoring.score_applications(self.spark, *locations, self.options.models)
        write_csv(scores, f"{self.output}/predictions")

    def features(self) -> None:
        """Write every application with its history features as Parquet."""
        features.write_feature_table(self.spark, self._inputs(), self.output)

    def export_features(self) -> None:
        """Write every application with its history features as CSV, and show control totals."""
        _show(features.export_feature_table(self.spark, self._inputs(), self.output))

    def load_csv(self) -> None:
        """Turn the four CSV inputs into typed Parquet tables, and show control totals."""
        _show(loading.load_csv_inputs(self.spark, self._inputs(), self.output))

    def load_uploads(self) -> None:
        """Turn branch uploads into typed rows and a quarantine."""
        loading.load_uploads(self.spark, self._location(UPLOADS), self.output)

    def correlations(self) -> None:
        """Write the extreme correlations with the label and the matrix of the strongest."""
        report = analysis.write_correlation_report(
            self.spark, self._location(TRAIN), self.output
        )
        _show(report.extremes.orderBy("corr"))

    def density(self) -> None:
        """Write one feature's density curves for repaid and for unpaid applications."""
        train = self._location(TRAIN)
        analysis.write_class_density(
            self.spark, train, self.output, self.options.feature
        )

    def class_summary(self) -> None:
        """Write every feature's medians by outcome, and one feature's density curves."""
        train = self._location(TRAIN)
        report = analysis.write_class_report(
            self.spark, train, self.output, self.options.feature
        )
        _show(report.summary.orderBy("feature"))

    def history_density(self) -> None:
        """Write the density curves of all history features, or one's curves and summary."""
        locations = map(self._location, (TRAIN, LOANS, STATEMENTS))
        feature = self.options.feature
        report = analysis.write_history_densities(
            self.spark, *locations, self.output, feature
        )
        if report.summary is not None:
            _show(report.summary)

    def refresh_predictions(self) -> None:
        """Rescore the applicants whose loans a delivery changes; the first call stores all."""
        predictions = PredictionStore(self.spark, self.output, self.options.models)
        if not predictions.exists():
            predictions.initialise(*map(self._table, (TEST, LOANS, STATEMENTS)))
        predictions.refresh(self._table(LOAN_CHANGES), self.options.label)

    def apply_changes(self) -> None:
        """Merge a delivery of loan changes into the stored loans and borrower profiles."""
        summarise = partial(numeric_profile, key=APPLICANT_ID, prefix=LOANS)
        profiles = BorrowerProfiles(self.spark, self.output, summarise)
        profiles.initialise(self._table(LOANS))
        profiles.apply(self._table(LOAN_CHANGES), self.options.label)

    def add_statements(self) -> None:
        """Merge a delivery of statements into the stored feature table."""
        inputs = Inputs.load(self.spark, self._inputs())
        feature_table = features.refreshable_feature_table(inputs, self.output)
        feature_table.add(inputs.statements, self.options.label)

    def stream(self) -> None:
        """Run a streaming job on the Parquet files that arrive in a folder."""
        job_factory, tables = _STREAMS[self.options.job]
        if job_factory is applications.ScoringStream:
            if not self.options.models:
                raise InputError("the scoring stream needs --models")
            job_factory = partial(job_factory, model_folder=self.options.models)
        job = job_factory(self.spark, self.output, *map(self._table, tables))
        options = self.options
        job.follow(options.inbox, options.schema, options.interval).awaitTermination()

    def query(self) -> None:
        """Run a ready-made query over a folder of tables and write its result as Parquet."""
        result = all_queries()[self.options.name](self.spark, self.options.data)
        _show(write_table(result, f"{self.output}/{self.options.name}"), rows=20)

    def _location(self, table: str) -> str:
        location = getattr(self.options, table)
        if not location and not self.options.data:
            raise InputError(
                f"say where {table} is, with {_TABLE_OPTIONS[table]} or --data"
            )
        return location or resolve_table_path(self.spark, self.options.data, table)

    def _table(self, table: str) -> DataFrame:
        return read_input(self.spark, self._location(table), table)

    def _inputs(self) -> Locations:
        return Locations(*map(self._location, INPUT_NAMES))

    def _model(self) -> dict:
        model_options = {
            "model_type": self.options.model_type,
            "folds": self.options.folds,
        }
        return model_options | dict(self.options.set)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Input errors print a one-line message and return exit code 2."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        options.run(_Commands(get_or_create_session(), options))
    except InputError as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-default jobs on Spark."
    )
    add = partial(_add_command, parser.add_subparsers(required=True, metavar="COMMAND"))
    _add_model_options(add(_Commands.train, INPUT_NAMES))
    resume = _add_model_options(add(_Commands.resume, INPUT_NAMES))
    resume.add_argument(
        "--max-folds", type=int, help="stop after fitting this many folds"
    )
    _add_model_options(add(_Commands.fit, (TRAIN, LOANS, STATEMENTS)))
    score = add(_Commands.score, (TEST, LOANS, STATEMENTS))
    score.add_argument("--models", required=True, help="the output folder of fit")
    add(_Commands.features, INPUT_NAMES)
    add(_Commands.export_features, INPUT_NAMES)
    add(_Commands.load_csv, INPUT_NAMES)
    add(_Commands.load_uploads, (UPLOADS,))
    add(_Commands.correlations, (TRAIN,))
    for command in (_Commands.density, _Commands.class_summary):
        add(command, (TRAIN,)).add_argument("--feature", default=BENCHMARK_SCORE)
    add(_Commands.history_density, (TRAIN, LOANS, STATEMENTS)).add_argument("--feature")
    refresh = add(
        _Commands.refresh_predictions, (TEST, LOANS, STATEMENTS, LOAN_CHANGES)
    )
    refresh.add_argument("--models", required=True, help="the output folder of fit")
    for subparser in (
        refresh,
        add(_Commands.apply_changes, (LOANS, LOAN_CHANGES)),
        add(_Commands.add_statements, INPUT_NAMES),
    ):
        subparser.add_argument(
            "--label", required=True, help="a delivery counts once per label"
        )
    stream = add(_Commands.stream, (LOANS, STATEMENTS))
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--schema", required=True, help="their columns, as 'name type, ...'"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    stream.add_argument(
        "--models", help="the output folder of fit, for the scoring job"
    )
    query = add(_Commands.query, ())
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def _add_command(
    subparsers, run: Callable, tables: Sequence[str]
) -> argparse.ArgumentParser:
    name = run.__name__.replace("_", "-")
    command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    command.set_defaults(run=run)
    command.add_argument("--output", required=True, help="the folder to write to")
    command.add_argument(
        "--data", required=not tables, help="a folder that holds the tables"
    )
    for table in tables:
        help_text = f"{table} as a Parquet or CSV path, or as table:NAME"
        command.add_argument(
            _TABLE_OPTIONS[table], dest=table, metavar="LOCATION", help=help_text
        )
    return command


def _add_model_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument("--model-type", choices=LEARNERS, default="logreg")
    command.add_argument("--folds", type=int, default=DEFAULT_FOLDS)
    command.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=NUMBER",
        help="a setting of the learner, such as c=0.01 or max_depth=8",
    )
    return command


def _setting(assignment: str) -> tuple[str, float]:
    name, _, value = assignment.partition("=")
    return name, json.loads(value)


def _show(df: DataFrame, rows: int = 1000) -> None:
    df.show(rows, truncate=60)
