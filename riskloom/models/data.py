"""The feature matrix shared by all models in a run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.errors import InputError
from riskloom.functions.sql import text
from riskloom.models.base import TrainingSet
from riskloom.models.layout import FeatureLayout
from riskloom.operators.folds import fold_column
from riskloom.operators.history import history_features
from riskloom.operators.projection import union_all
from riskloom.operators.scaling import Scaling
from riskloom.operators.vectors import Features
from riskloom.schema import APPLICANT_ID, DEFAULT_FOLDS, LABEL, TEST, TRAIN
from riskloom.sources.inputs import Inputs, union_applications
from riskloom.sources.tables import small_table

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def encode_applications(inputs: Inputs, layout: FeatureLayout) -> Features:
    """Encode all applications as unimputed feature vectors, with ``split``, id and label."""
    history = history_features(inputs.loans, inputs.statements, layout.history)
    label_expr = f"if({LABEL} IN (0, 1), int({LABEL}), NULL) AS {LABEL}"
    applications_df = union_applications(inputs.train, inputs.test)
    return layout.encode(applications_df, history, ["split", APPLICANT_ID, label_expr])


def stage_shapes(
    inputs: Inputs,
    layout: FeatureLayout,
    row_counts: Mapping[str, int],
    num_preprocessed_columns: int,
) -> DataFrame:
    """Return the row and column counts at each stage, given the vector count of each split."""
    raw_shapes = (
        df.selectExpr(
            "'raw' AS stage",
            f"{text(name)} AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
        )
        for name, df in inputs.by_name().items()
    )
    derived_shapes = [
        (stage, name, row_counts.get(split, 0), num_columns)
        for split, name in (("train", TRAIN), ("test", TEST))
        for stage, num_columns in (
            (
                "combined",
                len(inputs.by_name()[name].columns) + len(layout.history.names()),
            ),
            ("encoded", len(layout.names())),
            ("preprocessed", num_preprocessed_columns),
        )
    ]
    schema = "stage string, table_name string, n_rows bigint, n_columns int"
    return union_all(
        [*raw_shapes, small_table(inputs.train.sparkSession, derived_shapes, schema)]
    )


@dataclass(frozen=True)
class ModelData:
    """The materialized vectors of all applications. Training rows have a label and a ``fold``."""

    inputs: Inputs
    layout: FeatureLayout
    unfilled: Features
    folds: int

    @classmethod
    def build(
        cls, inputs: Inputs, num_folds: int = DEFAULT_FOLDS, align: bool = True
    ) -> ModelData:
        """Join, encode and assign folds. See :meth:`FeatureLayout.fit` for ``align``."""

        def fit_and_encode() -> tuple[FeatureLayout, Features]:
            layout = FeatureLayout.fit(inputs, align)
            return layout, encode_applications(inputs, layout)

        (layout, vectors), fold = run_concurrently(
            inputs.train.sparkSession,
            [fit_and_encode, lambda: fold_column(inputs.train, num_folds)],
        )
        vectors_df = vectors.rows.withColumn("fold", F.when(F.expr(IS_TRAIN), fold))
        return cls(
            inputs,
            layout,
            Features(vectors_df, vectors.names).materialized(),
            num_folds,
        )

    @cached_property
    def scaling(self) -> Scaling:
        """Feature medians and ranges, fitted on all training rows before splitting into folds."""
        return Scaling.fit(self.unfilled.where(IS_TRAIN), self.row_count("train"))

    def vectors(self, scaled: bool) -> Features:
        """Return the feature vectors, imputed and scaled if ``scaled`` is true."""
        return self.scaling.apply(self.unfilled) if scaled else self.unfilled

    def row_count(self, split: str) -> int:
        """Return the number of vectors in the ``train`` or ``test`` split."""
        return sum(n for (name, _, _), n in self._counts.items() if name == split)

    def training_set(self, vectors: Features) -> TrainingSet:
        """Build a training set from the training rows of ``vectors``, validating labels and size."""
        num_rows = self.row_count("train")
        counts_by_class = [
            [self._counts["train", k, y] for k in range(self.folds)] for y in (0, 1)
        ]
        num_unlabelled = num_rows - sum(map(sum, counts_by_class))
        if num_unlabelled:
            raise InputError(
                f"{LABEL} is neither 0 nor 1 in {num_unlabelled} row(s) of {TRAIN}"
            )
        if num_rows < 2 or not vectors.names:
            raise InputError(f"{TRAIN} needs at least two rows and one feature")
        train_class_counts = {
            k: tuple(sum(n) - n[k] for n in counts_by_class) for k in range(self.folds)
        }
        return TrainingSet(vectors.where(IS_TRAIN), num_rows, train_class_counts)

    def shapes(self, num_preprocessed_columns: int) -> DataFrame:
        """Return the row and column counts at each stage, given the final stage's column count."""
        row_counts = {split: self.row_count(split) for split in ("train", "test")}
        return stage_shapes(
            self.inputs, self.layout, row_counts, num_preprocessed_columns
        )

    @cached_property
    def _counts(self) -> Counter:
        counts = self.unfilled.rows.groupBy("split", "fold", LABEL).count().collect()
        return Counter({(split, fold, label): n for split, fold, label, n in counts})
