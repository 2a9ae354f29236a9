"""What a classifier gets right and wrong at each probability from which it could predict class 1."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.operators.encoding import LABEL_IDX

#: Cut-offs in percent.
CUTOFFS = range(1, 100)


def outcomes_by_cutoff(scored: DataFrame) -> dict[int, tuple[int, int, int]]:
    """For each cut-off in percent the rows predicted 1 rightly, predicted 1 wrongly and predicted 0 wrongly.

    A row is predicted 1 if its probability is above the cut-off.  One aggregation counts the rows by how many cut-offs
    they pass, so only a few hundred counts reach the driver.
    """
    passed = F.greatest(F.least(F.ceil(F.col("probability") * 100) - 1, F.lit(len(CUTOFFS))), F.lit(0))
    rows = scored.groupBy(passed.alias("passed"), (F.col(LABEL_IDX) == 1).alias("is_1")).count().collect()
    counts = np.zeros((2, len(CUTOFFS) + 1), np.int64)
    for row in rows:
        counts[int(row["is_1"]), row["passed"]] += row["count"]
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    return {c: (int(above[1, c]), int(above[0, c]), int(counts[1].sum() - above[1, c])) for c in CUTOFFS}


def best_cutoff(wrong: dict[int, int]) -> int:
    """The cut-off with the fewest wrong rows; of equal ones the nearest to 50, then the lower."""
    return min(wrong, key=lambda c: (wrong[c], abs(c - 50), c))
