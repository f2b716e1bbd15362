"""Linear regression for imputing a column's missing values from other columns."""

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.learning.features import assemble_features


def add_linear_estimate(
    df: DataFrame, features: Sequence[str], target: str, name: str = "estimate"
) -> DataFrame:
    """Add the least-squares estimate of ``target``, fitted on the rows where it is not null.

    The estimate is null if there are no such rows. The features must be finite.
    """
    train_df = df.filter(col(target).isNotNull())
    if train_df.isEmpty():
        return df.withColumn(name, lit(None).cast("double"))
    model = LinearRegression(labelCol=target).fit(assemble_features(train_df, features))
    # Scoring with column arithmetic stays within whole-stage codegen and avoids assembling vectors.
    terms = (
        col(c).cast("double") * float(w) for c, w in zip(features, model.coefficients)
    )
    return df.withColumn(name, sum(terms, lit(model.intercept)))
