"""Logistic regression on categorical and numeric features, tolerant of nulls and unseen values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

HASH_BUCKETS = 2**13
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


def fit_and_score(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit the boolean ``label_col`` on ``training_df`` and add ``probability`` to ``scoring_df``.

    Categorical features are hashed, so no vocabulary is collected and unseen values are safe.
    Missing numeric values are imputed with the training mean. Unless both classes appear in
    training, every row gets the same smoothed positive rate. ``scoring_df`` never affects the fit.
    """
    summary = training_df.agg(
        count("*").alias("rows"),
        count_if(label_col).alias("positives"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in numeric_cols),
    ).first()
    n_rows = summary["rows"]
    n_positives = summary["positives"]
    if n_positives in (0, n_rows):
        return scoring_df.withColumn(
            "probability", lit((n_positives + 1) / (n_rows + 2))
        )

    standardized = {}
    for name in numeric_cols:
        mean, stddev = summary[name]
        standardized[f"_{name}"] = coalesce(
            (col(name) - mean) / (stddev or 1), lit(0.0)
        )
    # This L2 penalty is a standard normal prior on each weight, which shrinks rare categories.
    regression = LogisticRegression(
        labelCol="_label",
        probabilityCol="_probabilities",
        regParam=1 / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    hasher = FeatureHasher(
        inputCols=[*categorical_cols, *standardized],
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    examples = training_df.withColumns(
        {**standardized, "_label": col(label_col).cast("double")}
    )
    model = regression.fit(hasher.transform(examples))
    predictions = model.transform(
        hasher.transform(scoring_df.withColumns(standardized))
    )
    probability = vector_to_array("_probabilities")[1]
    return predictions.select(*scoring_df.columns, probability.alias("probability"))
