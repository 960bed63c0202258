"""The names and order of all model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.columns import disambiguate_names, feature_columns
from riskloom.functions.sql import array_of, number
from riskloom.operators.encoding import indicator_formulas
from riskloom.operators.history import HistoryLayout
from riskloom.operators.joins import left_join_profile
from riskloom.operators.vectors import Features
from riskloom.operators.vocabulary import Vocabulary, fit_vocabularies
from riskloom.schema import APPLICANT_ID
from riskloom.sources.inputs import Inputs


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector order: numeric application columns, history features, category indicators."""

    numbers: list[str]
    history: HistoryLayout
    indicators: Vocabulary

    @classmethod
    def fit(cls, inputs: Inputs, align: bool = True) -> FeatureLayout:
        """Infer the feature layout from the training table.

        With ``align``, only columns and categories also present in the test table are kept.
        Otherwise the test table is ignored, for example when future applications are unknown.
        """
        applications = (inputs.train, inputs.test) if align else inputs.train
        sources = inputs.loans, inputs.statements, applications
        loan_vocab, statement_vocab, indicators = fit_vocabularies(*sources)
        numeric_columns = feature_columns(inputs.train)
        if align:
            test_columns = set(feature_columns(inputs.test))
            numeric_columns = [name for name in numeric_columns if name in test_columns]
        history = HistoryLayout.of(
            inputs.loans, inputs.statements, loan_vocab, statement_vocab
        )
        return cls(numeric_columns, history, indicators)

    @classmethod
    def from_dict(cls, data: dict) -> FeatureLayout:
        """Rebuild a layout from the output of :func:`dataclasses.asdict`."""
        return cls(
            data["numbers"], HistoryLayout(**data["history"]), data["indicators"]
        )

    def names_by_origin(self) -> dict[str, list[str]]:
        """Return the exact feature names in vector order, grouped by source."""
        return {
            "application": self.numbers,
            **self.history.names_by_origin(),
            "indicator": [
                formula.name for formula in indicator_formulas(self.indicators)
            ],
        }

    def names(self) -> list[str]:
        """Return the exact feature names in vector order."""
        return [name for names in self.names_by_origin().values() for name in names]

    def application_columns(self) -> list[str]:
        """Return the columns required to encode an application table."""
        return [APPLICANT_ID, *self.numbers, *self.indicators]

    def encode(
        self, applications: DataFrame, history: DataFrame, passthrough: Sequence[str]
    ) -> Features:
        """Assemble one feature vector per application, without imputing missing values.

        ``history`` holds the history features of this layout. ``passthrough`` lists additional
        SQL expressions to include in the output.
        """
        feature_exprs = [
            *map(number, self.numbers),
            *map(number, disambiguate_names(self.history.names())),
            *(
                f"double({formula.sql})"
                for formula in indicator_formulas(self.indicators)
            ),
        ]
        vector_expr = f"{array_of(feature_exprs, 'double')} AS features"
        df = left_join_profile(applications, history, APPLICANT_ID).selectExpr(
            *passthrough, vector_expr
        )
        return Features(df, self.names())
