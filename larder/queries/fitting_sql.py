"""DuckDB SQL for the expected scaling results. Fitted models are tested against invariants."""

from larder.queries.common_sql import VALID_FEATURES
from larder.schemas import FEATURES

_CENTRED = ", ".join(f"{f} - avg({f}) OVER () AS {f}" for f in FEATURES)
_STANDARDISED = ", ".join(
    f"coalesce(({f} - avg({f}) OVER ()) / nullif(stddev({f}) OVER (), 0), 0) AS {f}"
    for f in FEATURES
)

CENTRED_FEATURES = f"SELECT id, {_CENTRED} FROM {VALID_FEATURES}"
STANDARDISED_FEATURES = f"SELECT id, {_STANDARDISED} FROM {VALID_FEATURES}"
