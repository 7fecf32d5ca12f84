"""Ridge regression on hashed categorical and word features, solved exactly after a single pass.

Categorical and word features use separate index ranges, so words never collide with categoricals.
Word features are counts, which lets the intercept absorb boilerplate shared by all rows.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    from_json,
    lit,
    pmod,
    transform,
)

TRAIT_SLOTS, WORD_SLOTS = 2048, 512
# L2 penalties, in rows: a feature seen in about this many rows has its weight shrunk by half.
TRAIT_PENALTY, WORD_PENALTY = 8.0, 32.0

_INTERCEPT_INDEX = TRAIT_SLOTS + WORD_SLOTS
# Targets are rounded to multiples of this step, so sums are exact and independent of row order.
_TARGET_STEP = 2.0**-10


def hash_features(categoricals: Sequence[Column], tokens: Column) -> Column:
    """Return a row's feature indices, hashing each categorical twice to tolerate one collision."""
    categorical_idx = [
        pmod(F.hash(lit(salt), column), TRAIT_SLOTS)
        for salt, column in enumerate([*categoricals, *categoricals])
    ]
    token_idx = transform(
        tokens, lambda token: TRAIT_SLOTS + pmod(F.hash(token), WORD_SLOTS)
    )
    return concat(array(*categorical_idx, lit(_INTERCEPT_INDEX)), token_idx)


def fit(examples: DataFrame) -> DataFrame:
    """Fit a ``weight`` for each active feature ``slot`` from rows of ``slots`` and ``target``."""
    target_idx = _INTERCEPT_INDEX + 1

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((target_idx + 1, target_idx + 1))
        chunks = (
            batch.slice(i, 2000)
            for batch in batches
            for i in range(0, len(batch), 2000)
        )
        for chunk in chunks:
            active, col_idx = np.unique(
                chunk["slots"].flatten().to_numpy(), return_inverse=True
            )
            row_idx = np.repeat(
                np.arange(len(chunk)), chunk["slots"].value_lengths().to_numpy()
            )
            design = np.zeros((len(chunk), len(active) + 1))
            np.add.at(design, (row_idx, col_idx), 1)
            design[:, -1], columns = chunk["target"].to_numpy(), [*active, target_idx]
            gram[np.ix_(columns, columns)] += design.T @ design
        cells = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": cells, "product": gram.ravel()[cells]})

    rounded_target = (F.round(col("target") / _TARGET_STEP) * _TARGET_STEP).alias(
        "target"
    )
    partials = examples.select("slots", rounded_target).mapInArrow(
        compute_gram, "cell long, product double"
    )
    cells, totals = partials.groupBy("cell").sum("product").toArrow().columns
    gram = np.zeros((target_idx + 1, target_idx + 1))
    gram.flat[cells.to_numpy()] = totals.to_numpy()
    gram += np.triu(gram, 1).T

    active = np.flatnonzero(np.diag(gram)[:target_idx])
    penalties = np.repeat(
        [TRAIT_PENALTY, WORD_PENALTY, 0], [TRAIT_SLOTS, WORD_SLOTS, 1]
    )[active]
    weights = np.linalg.solve(
        gram[np.ix_(active, active)] + np.diag(penalties), gram[active, target_idx]
    )
    return examples.sparkSession.createDataFrame(
        pa.table({"slot": active, "weight": weights})
    )


def prediction(model: DataFrame) -> Column:
    """Build the model's prediction expression over ``slots``."""
    weight_by_slot = dict(model.collect())
    weights_json = json.dumps(
        [weight_by_slot.get(slot, 0.0) for slot in range(_INTERCEPT_INDEX + 1)]
    )
    weights = from_json(lit(weights_json), "array<double>")
    return aggregate("slots", lit(0.0), lambda acc, slot: acc + weights[slot])
