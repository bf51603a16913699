"""L2-regularized logistic regression using Newton's method, for one or many groups at once.

Each task computes partial sums of the loss, gradient and Hessian for its partition, Spark aggregates them by group,
and each group takes one step per pass. Convergence takes only a few passes, so each one rereads the data from storage:
nothing is cached, and a task holds one Arrow batch at a time regardless of dataset size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.errors import TrainingDataError
from flightlens.models.matrices import iter_matrices

_STEP_TOLERANCE = 1e-3


def minimize_log_loss(
    df: DataFrame, means: np.ndarray, stddevs: np.ndarray, max_passes: int
) -> np.ndarray:
    """Return each group's optimal coefficients for its standardized features, with the intercept last.

    ``df`` must be in a format that ``iter_matrices`` reads, with values ordered as slot, label, weight, then features.
    The slot is the group's row index in ``means`` and ``stddevs``. A step that increases a group's loss is halved.
    Converged groups are skipped in later passes.
    """
    num_groups = len(means)
    num_params = means.shape[1] + 1
    penalty_mask = np.append(np.ones(num_params - 1), 0.0)
    best_params = np.zeros((num_groups, num_params))
    step = np.zeros((num_groups, num_params))
    best_loss = np.full(num_groups, np.inf)
    active = np.ones(num_groups, bool)
    for _ in range(max_passes):
        trial_params = best_params + step
        sums = _aggregate_loss_derivatives(df, active, means, stddevs, trial_params)
        loss = sums[:, 0] + (trial_params**2 @ penalty_mask) / 2
        gradient = sums[:, 1 : num_params + 1] + trial_params * penalty_mask
        hessian = sums[:, num_params + 1 :].reshape(
            num_groups, num_params, num_params
        ) + np.diag(penalty_mask)

        improved = active & (loss <= best_loss)
        best_params[improved], best_loss[improved] = (
            trial_params[improved],
            loss[improved],
        )
        step[improved] = -np.linalg.solve(
            hessian[improved], gradient[improved, :, None]
        )[..., 0]
        step[active & ~improved] /= 2
        active = np.abs(step).max(axis=1) >= _STEP_TOLERANCE
        if not active.any():
            return best_params + step
    raise TrainingDataError(f"The logistic fit did not converge in {max_passes} passes")


def _aggregate_loss_derivatives(
    df: DataFrame,
    active: np.ndarray,
    means: np.ndarray,
    stddevs: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Compute the weighted log loss, gradient and flattened Hessian for each ``active`` group in one pass."""
    num_groups, num_params = coefficients.shape
    shape = (num_groups, 1 + num_params + num_params * num_params)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for matrix in iter_matrices(batches):
            if num_groups > 1:
                active_rows = np.flatnonzero(active[matrix[0].astype(int)])
                matrix = matrix.take(
                    active_rows[matrix[0, active_rows].argsort(kind="stable")], axis=1
                )
            slots, starts = np.unique(matrix[0].astype(int), return_index=True)
            for slot, group_matrix in zip(slots, np.split(matrix, starts[1:], axis=1)):
                y = group_matrix[1]
                w = group_matrix[2]
                x = np.ones((num_params, group_matrix.shape[1]))
                np.subtract(group_matrix[3:], means[slot, :, None], out=x[:-1])
                x[:-1] /= stddevs[slot, :, None]
                margin = coefficients[slot] @ x
                softplus = np.logaddexp(0, margin)
                p = np.exp(margin - softplus)
                loss = w @ (softplus - y * margin)
                gradient = x @ (w * (p - y))
                x *= np.sqrt(w * p * (1 - p))
                sums[slot] += np.concatenate([[loss], gradient, (x @ x.T).ravel()])
        slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {
                "slot": slots,
                "sums": pa.array([row.tobytes() for row in sums[slots]], pa.binary()),
            }
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(packed) for packed in sorted(partials["sums"].to_pylist())
        )
        return pa.table({"slot": partials["slot"][:1], "sums": [total.tobytes()]})

    schema = "slot bigint, sums binary"
    totals_df = (
        df.mapInArrow(compute_partial_sums, schema)
        .groupBy("slot")
        .applyInArrow(merge_partial_sums, schema)
    )
    sums = np.zeros(shape)
    for slot, packed in totals_df.collect():
        sums[slot] = np.frombuffer(packed)
    if not np.isfinite(sums).all():
        raise TrainingDataError("A logistic fit needs finite features")
    return sums
