"""Principal component analysis (PCA) for plotting high-dimensional features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql_text import double_literal, quoted
from larder.learning.features import Scaler


def project_components(
    df: DataFrame, features: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Add the principal component scores (``pc1``, ``pc2``, ...) of the standardised features.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    scaler = Scaler.fit(df, features, with_std=True)
    _, eigenvectors = np.linalg.eigh(
        _scatter_matrix(scaler.transform(df), features), UPLO="U"
    )

    components = {}
    for number, loadings in enumerate(eigenvectors.T[::-1][:n_components], start=1):
        # Treat magnitudes that differ only by rounding error as tied, and take the first.
        max_index = np.argmax(np.abs(loadings) > np.abs(loadings).max() - 1e-12)
        weights = map(double_literal, loadings * np.sign(loadings[max_index]))
        terms = (
            f"{expr} * {weight}" for expr, weight in zip(scaler.expressions(), weights)
        )
        components[f"pc{number}"] = F.expr(" + ".join(terms))
    return df.withColumns(components)


def _scatter_matrix(centred_df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the upper triangle of the scatter matrix.

    The scatter matrix has the same eigenvectors as the covariance matrix.
    """
    upper = np.triu_indices(len(features))
    products = (
        f"sum({quoted(features[i])} * {quoted(features[j])})" for i, j in zip(*upper)
    )
    matrix = np.zeros((len(features), len(features)))
    matrix[upper] = [total or 0.0 for total in centred_df.selectExpr(*products).first()]
    return matrix
