"""Shuffled, equal-sized cross-validation folds and per-fold class weights."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.schema import APPLICANT_ID, DEFAULT_FOLDS, DEFAULT_SEED, LABEL

# Digests are uniformly distributed, so their first four hex digits give 65,536 balanced buckets.
_BUCKET_DIGITS = 4


def fold_column(
    applications: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Build an expression that assigns each application to a fold using only its id.

    Applications are ordered by the MD5 digest of ``{seed}:{id}``, then by id, and split into
    contiguous folds. The first ``n mod folds`` folds get one extra row. Only the fold boundaries
    are looked up, so the expression applies to any table with these ids without a sort or
    a join.
    """
    if folds < 2:
        raise InputError(f"cross-validation needs at least 2 folds, not {folds}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(APPLICANT_ID).cast("string")))
    keys = applications.select(digest.alias("digest"), APPLICANT_ID)
    fold = F.lit(0)
    for first_digest, first_id in _find_fold_boundaries(keys, folds):
        boundary = F.struct(
            F.lit(first_digest).alias("digest"), F.lit(first_id).alias(APPLICANT_ID)
        )
        fold += (F.struct(digest.alias("digest"), APPLICANT_ID) >= boundary).cast("int")
    return fold.alias("fold")


def _find_fold_boundaries(keys: DataFrame, folds: int) -> list:
    """Return the digest and id of the first row of each fold except fold 0."""
    keys = keys.withColumn("bucket", F.substring("digest", 1, _BUCKET_DIGITS))
    bucket_sizes = keys.groupBy("bucket").count().toArrow().sort_by("bucket")
    offsets = np.concatenate([[0], np.cumsum(bucket_sizes["count"].to_numpy())])
    fold_size, remainder = divmod(int(offsets[-1]), folds)
    boundaries = []
    for rank in (fold * fold_size + min(fold, remainder) for fold in range(1, folds)):
        if rank < offsets[-1]:
            index = int(np.searchsorted(offsets, rank, side="right")) - 1
            boundaries.append(
                (bucket_sizes["bucket"][index].as_py(), rank - offsets[index] + 1)
            )
    if not boundaries:
        return []
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY bucket ORDER BY digest, {APPLICANT_ID})"
    )
    return (
        keys.where(F.col("bucket").isin([bucket for bucket, _ in boundaries]))
        .withColumn("place", row_number)
        .where(
            " OR ".join(
                f"(bucket = '{bucket}' AND place = {position})"
                for bucket, position in boundaries
            )
        )
        .select("digest", APPLICANT_ID)
        .collect()
    )


def explode_training_folds_sql(folds: int) -> str:
    """Build SQL that explodes a row into one per ``model_fold``, excluding its own ``fold``."""
    return f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS model_fold"


def class_weights(fold_assignments: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Compute the training row count and balanced class weight for each fold and class.

    A row's weight is ``n / (classes * rows of its class)``, so the weights sum to ``n``.
    """
    counts = fold_assignments.groupBy("fold", LABEL).count()
    training_counts = (
        counts.selectExpr(explode_training_folds_sql(folds), LABEL, "count")
        .repartition("model_fold")
        .groupBy("model_fold", LABEL)
        .agg(F.expr("sum(count) AS n_rows"))
    )
    weight = "avg(n_rows) OVER (PARTITION BY model_fold) / n_rows AS weight"
    return training_counts.selectExpr("model_fold AS fold", LABEL, "n_rows", weight)
