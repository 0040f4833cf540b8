"""Support vector regression (SVR) of price on weekday and hour only, tuned per series.

The one-hot encoded weekday and hour have only 168 combinations, so the kernel matrix is 168 x 168 regardless of
series length. Spark distributes the series across tasks. A fit takes thousands of cheap iterations, so each task
vectorizes them across several series and all their hyperparameter combinations and cross-validation folds.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    hour,
    size,
    sort_array,
    struct,
    weekday,
)
from pyspark.sql.types import ArrayType, BooleanType

from pricecast.functions.clock import HOURS_PER_WEEK
from pricecast.operators.joins import shuffle_join
from pricecast.operators.splits import with_half_split
from pricecast.sources.schemas import DOUBLE, INT, LONG, TEXT, struct_of
from pricecast.sources.scratch import materialize

_RESULT = struct_of(
    n_train=LONG,
    n_test=LONG,
    cost=INT,
    kernel=TEXT,
    gamma=DOUBLE,
    in_sample_mse=DOUBLE,
    out_of_sample_mse=DOUBLE,
    dummy_mse=DOUBLE,
    converged=BooleanType(),
    fitted=ArrayType(DOUBLE),
)
_HOURS_PER_BUNDLE = 2**17
_SERIES_PER_BUNDLE = 128
# Cap the number of active fits so that their arrays stay in the CPU cache regardless of bundle size.
_FITS_AT_ONCE = 384
# NumPy copies broadcast operands into its ufunc buffer unless the buffer is shorter than a row.
_BUFFER_SIZE = 160
# Weight update directions: increase and decrease.
_SIGNS = np.array([[1.0], [-1.0]])
_MAX_STEPS = 200_000
# Convergence tolerance in dollars: the largest allowed gap between the samples' bounds on the intercept.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CalendarParamGrid:
    """The hyperparameter grid to search. A gamma of 0 means ``1 / n_features``."""

    costs: Sequence[int] = (1, 10, 100)
    kernels: Sequence[str] = ("rbf", "sigmoid")
    gammas: Sequence[float] = (0.0, 0.1)
    epsilon: float = 0.1
    n_blocks: int = 3
    min_hours: int = 24

    def run(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Tune on the first half of each hourly series and score both halves, with the training mean as a baseline.

        The best parameters maximize the mean cross-validated R-squared over contiguous folds of the first half.
        ``converged`` is false if any fit for the series reached the iteration limit without converging.
        """
        return self._fit(series, keys).drop("fitted")

    def predictions(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return every hour scored by :meth:`run`, with its split as ``role`` and the best model's ``y_pred``."""
        series = materialize(series)
        joined = shuffle_join(
            with_half_split(series, keys),
            self._fit(series, keys).select(*keys, "fitted"),
            keys,
        )
        return joined.select(
            *keys,
            "hour_start",
            "role",
            "price",
            get("fitted", _hour_of_week()).alias("y_pred"),
        )

    def _fit(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        def tune_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in filter(len, batches):
                bundle_size = np.clip(
                    _HOURS_PER_BUNDLE // batch["_prices"].map(len).max(),
                    1,
                    _SERIES_PER_BUNDLE,
                )
                for _, bundle in batch.groupby(
                    np.arange(len(batch)) % math.ceil(len(batch) / bundle_size)
                ):
                    results = self._tune(
                        list(bundle["_slots"]), list(bundle["_prices"])
                    )
                    yield bundle[list(keys)].join(
                        pd.DataFrame(results, bundle.index, _RESULT.names)
                    )

        sorted_hours = sort_array(
            collect_list(struct("hour_start", _hour_of_week().alias("slot"), "price"))
        )
        grouped = (
            series.groupBy(*keys)
            .agg(sorted_hours.alias("_hours"))
            .where(size("_hours") >= self.min_hours)
        )
        grouped = grouped.select(
            *keys,
            col("_hours.slot").alias("_slots"),
            col("_hours.price").alias("_prices"),
        )
        # Use one task per core to keep the bundles full.
        partitioned = grouped.repartition(
            series.sparkSession.sparkContext.defaultParallelism
        )
        return partitioned.mapInPandas(
            tune_series, struct_of(series.select(*keys).schema, _RESULT)
        )

    def _tune(
        self, slots: Sequence[np.ndarray], prices: Sequence[np.ndarray]
    ) -> list[tuple]:
        """Run the grid search and return one result per series, independent of the other series."""
        kernel_params = list(product(self.kernels, self.gammas))
        grid = [(cost, *params) for cost in self.costs for params in kernel_params]
        kernels, offsets = _build_shared_kernels(slots, kernel_params)
        slot = np.concatenate(slots)
        price = np.concatenate(prices)
        series_indices = np.split(
            np.arange(len(price)),
            np.cumsum([len(arr) for arr in prices[:-1]], dtype=int),
        )
        train, test = zip(*(np.split(idx, [len(idx) // 2]) for idx in series_indices))
        converged = np.ones(len(series_indices), bool)

        def fit(specs: Sequence[tuple[int, int, np.ndarray]]) -> np.ndarray:
            """Return the fitted prices for each (series index, grid index, training indices) tuple."""
            series_ids, grid_ids, samples = map(list, zip(*specs))
            costs = np.array([grid[grid_id][0] for grid_id in grid_ids])
            weights = _Weights(costs, self.epsilon, slot, price, samples)
            # Exiting np.errstate restores the buffer size.
            with np.errstate():
                np.setbufsize(_BUFFER_SIZE)
                fitted, success = _optimise(
                    weights,
                    kernels,
                    offsets[series_ids] + np.array(grid_ids) % len(kernel_params),
                )
            np.logical_and.at(converged, series_ids, success)
            return fitted

        folds = [
            (i, fold)
            for i, idx in enumerate(train)
            for fold in np.array_split(idx, self.n_blocks)
        ]
        cv_train = [(i, np.setdiff1d(train[i], fold)) for i, fold in folds]
        cv_fitted = fit(
            [(i, grid_id, idx) for i, idx in cv_train for grid_id in range(len(grid))]
        )
        r2 = np.zeros((len(series_indices), len(grid)))
        for (i, fold), fitted in zip(folds, np.split(cv_fitted, len(folds))):
            if np.ptp(price[fold]) > 0:
                r2[i] += (
                    1
                    - np.mean((fitted[:, slot[fold]] - price[fold]) ** 2, axis=1)
                    / price[fold].var()
                )

        best_specs = list(zip(range(len(series_indices)), r2.argmax(axis=1), train))
        results = []
        for (i, best, train_idx), test_idx, fitted in zip(
            best_specs, test, fit(best_specs)
        ):
            errors = [
                np.mean((fitted[slot[idx]] - price[idx]) ** 2)
                for idx in (train_idx, test_idx)
            ]
            dummy_mse = np.mean((price[test_idx] - price[train_idx].mean()) ** 2)
            results.append(
                (
                    len(train_idx),
                    len(test_idx),
                    *grid[best],
                    *errors,
                    dummy_mse,
                    converged[i],
                    fitted,
                )
            )
        return results


def _hour_of_week() -> Column:
    """Return the hour of the week, where 0 is Monday 00:00."""
    return weekday("hour_start") * 24 + hour("hour_start")


def indicators(slot: np.ndarray) -> np.ndarray:
    """One-hot encode every hour of the week by the observed weekdays and hours, dropping the first level of each."""
    parts = zip(np.divmod(np.arange(HOURS_PER_WEEK), 24), np.divmod(slot, 24))
    return np.hstack(
        [levels[:, None] == np.unique(observed)[1:] for levels, observed in parts]
    ).astype(float)


def kernel_matrix(features: np.ndarray, kernel: str, gamma: float) -> np.ndarray:
    """Compute the pairwise kernel matrix for all hours of the week."""
    gamma = gamma or 1 / max(features.shape[1], 1)
    gram = features @ features.T
    if kernel == "rbf":
        return np.exp(-gamma * (gram.diagonal()[:, None] + gram.diagonal() - 2 * gram))
    if kernel != "sigmoid":
        raise ValueError(f"unknown kernel {kernel!r}")
    return np.tanh(gamma * gram)


def _build_shared_kernels(
    slots: Sequence[np.ndarray], kernel_params: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kernel matrices, shared by series with the same weekdays and hours, and each series' offset."""
    offset_cache: dict[bytes, int] = {}
    matrices, offsets = [], []
    for features in map(indicators, slots):
        offsets.append(offset_cache.setdefault(features.tobytes(), len(matrices)))
        if offsets[-1] == len(matrices):
            matrices += [kernel_matrix(features, *params) for params in kernel_params]
    return np.stack(matrices), np.array(offsets)


def fit_slots(
    kernels: np.ndarray,
    costs: np.ndarray,
    epsilon: float,
    slot: np.ndarray,
    price: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Fit one series with each (kernel matrix, cost) pair; return hour-of-week prices and whether all converged."""
    weights = _Weights(
        costs, epsilon, slot, price, [np.arange(len(price))] * len(costs)
    )
    fitted, converged = _optimise(weights, kernels, np.arange(len(costs)))
    return fitted, bool(converged.all())


class _Weights:
    """The dual weight of every sample in a batch of fits, indexed by fit, hour of the week and occurrence."""

    def __init__(
        self,
        costs: np.ndarray,
        epsilon: float,
        slot: np.ndarray,
        price: np.ndarray,
        samples: Sequence[np.ndarray],
    ) -> None:
        indices = np.concatenate(samples)
        sizes = [len(sample) for sample in samples]
        cell = np.repeat(np.arange(len(sizes)), sizes) * HOURS_PER_WEEK + slot[indices]
        occurrence = pd.Series(cell).groupby(cell).cumcount().to_numpy()
        shape = (len(sizes) * HOURS_PER_WEEK, occurrence.max() + 1)
        self.costs = costs
        self.epsilon = epsilon
        self.weight = np.zeros(shape)
        self.price = np.zeros(shape)
        # Earlier samples rank higher and take precedence in ties; rank 0 marks padding.
        self.rank = np.zeros(shape, np.min_scalar_type(max(sizes)))
        self.rank[cell, occurrence] = np.repeat(np.cumsum(sizes), sizes) - np.arange(
            len(indices)
        )
        self.price[cell, occurrence] = price[indices]
        # For each direction, residual minus margin bounds the intercepts at which an update improves the objective.
        initial_margins = self._margins(np.zeros(len(costs)), costs).repeat(
            HOURS_PER_WEEK, axis=1
        )
        self.margin = np.where(self.rank > 0, initial_margins[..., None], np.inf)

    def shift(
        self,
        fit_ids: np.ndarray,
        up_idx: np.ndarray,
        down_idx: np.ndarray,
        raw_step: np.ndarray,
    ) -> np.ndarray:
        """Transfer weight between two samples per fit, clipping at zero or the cost, and return the applied step."""
        weight = self.weight.ravel()
        cost = self.costs.take(fit_ids)
        indices = np.concatenate((up_idx, down_idx))
        signed = _SIGNS * weight.take(indices).reshape(2, -1)
        step = np.minimum(
            raw_step, np.minimum(*np.where(signed < 0, -signed, cost - signed))
        )
        weight[up_idx] += step
        weight[down_idx] -= step
        for margin, updated in zip(
            self.margin,
            self._margins(weight.take(indices), np.concatenate((cost, cost))),
        ):
            margin.put(indices, updated)
        return step

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """Return the flat index, rank, price and signed margin of the best sample to update per direction and cell.

        The margin is infinite if no sample can be updated in that direction.
        """
        scores = _SIGNS[..., None] * self.price.take(cells, axis=0) - self.margin.take(
            cells, axis=1
        )
        indices = cells * self.price.shape[1] + scores.argmax(axis=2)
        margins = np.array(
            [self.margin[0].take(indices[0]), -self.margin[1].take(indices[1])]
        )
        return [indices, self.rank.take(indices), self.price.take(indices), margins]

    def _margins(self, weight: np.ndarray, cost: np.ndarray) -> np.ndarray:
        signed = _SIGNS * weight
        return np.where(
            signed < cost, np.where(signed < 0, -self.epsilon, self.epsilon), np.inf
        )


def _optimise(
    weights: _Weights, kernels: np.ndarray, kernel_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each fit and return its fitted price for every hour of the week and whether it converged.

    Uses sequential minimal optimisation (SMO): each step transfers weight between the best pair of samples. This also
    handles the sigmoid kernel, which is not positive definite. Only the best candidates to increase and decrease
    for each hour of the week are compared, and a step refreshes them for just two hours. When a fit finishes, its
    row is reused by a pending fit.
    """

    def get_candidates(fit_ids: np.ndarray) -> list[np.ndarray]:
        cells = fit_ids[:, None] * HOURS_PER_WEEK + np.arange(HOURS_PER_WEEK)
        return [
            arr.reshape(2, *cells.shape) for arr in weights.candidates(cells.ravel())
        ]

    diagonals = kernels.diagonal(axis1=1, axis2=2)
    kernel_rows = kernels.reshape(-1, HOURS_PER_WEEK)
    curvatures = np.maximum(
        diagonals[:, None] + diagonals[..., None] - 2 * kernels, 1e-12
    ).reshape(kernel_rows.shape)
    results = np.zeros((len(kernel_ids), HOURS_PER_WEEK))
    converged = np.zeros(len(kernel_ids), bool)
    active, pending = np.split(np.arange(len(kernel_ids)), [_FITS_AT_ONCE])
    candidates, n_steps = get_candidates(active), np.zeros(len(active), int)
    fitted, *buffers = np.zeros((5, len(active), HOURS_PER_WEEK))
    while len(active):
        (indices, ranks, prices, margins), (work, gaps, rows, zeros) = candidates, (
            arr[: len(active)] for arr in buffers
        )
        starts = np.arange(0, fitted.size, HOURS_PER_WEEK)
        kernel_offsets = kernel_ids.take(active) * HOURS_PER_WEEK
        # Find the highest intercept below which a weight should increase, and its gaps to the bounds for decreasing.
        np.subtract(np.subtract(prices[0], fitted, out=work), margins[0], out=work)
        up = _first_greatest(work, ranks[0], starts)
        intercept = work.take(starts + up)[:, None]
        np.subtract(np.subtract(prices[1], fitted, out=gaps), margins[1], out=gaps)
        np.maximum(np.subtract(intercept, gaps, out=gaps), zeros, out=gaps)

        curvature = curvatures.take(kernel_offsets + up, axis=0, out=rows, mode="clip")
        down = _first_greatest(
            np.divide(np.multiply(gaps, gaps, out=work), curvature, out=work),
            ranks[1],
            starts,
        )
        up_idx, down_idx = pair = starts + [up, down]
        gap = gaps.take(down_idx)
        step = weights.shift(
            active,
            indices[0].take(up_idx),
            indices[1].take(down_idx),
            gap / curvature.take(down_idx),
        )
        kernel_rows.take(kernel_offsets + up, axis=0, out=work, mode="clip")
        work -= kernel_rows.take(kernel_offsets + down, axis=0, out=rows, mode="clip")
        fitted += np.multiply(step[:, None], work, out=work)

        refresh_idx = np.array([pair, pair + fitted.size])
        for arr, updated in zip(
            candidates,
            weights.candidates((active * HOURS_PER_WEEK + [up, down]).ravel()),
        ):
            arr.put(refresh_idx, updated)

        n_steps += 1
        if (within_tol := ~(gap > _TOLERANCE)).any():
            within_tol[within_tol] = ~(gaps[within_tol].max(axis=1) > _TOLERANCE)
        if len(done := np.flatnonzero(within_tol | (n_steps >= _MAX_STEPS))):
            results[active[done]], converged[active[done]] = (
                fitted[done] + intercept[done],
                within_tol[done],
            )
            freed = done[: len(pending)]
            unused = done[len(pending) :]
            active[freed], pending, fitted[freed], n_steps[freed] = (
                pending[: len(freed)],
                pending[len(freed) :],
                0,
                0,
            )
            for arr, updated in zip(candidates, get_candidates(active[freed])):
                arr[:, freed] = updated
            if len(unused):
                remaining = np.delete(np.arange(len(active)), unused)
                active, fitted, n_steps = (
                    active[remaining],
                    fitted[remaining],
                    n_steps[remaining],
                )
                candidates = [arr.take(remaining, axis=1) for arr in candidates]
    return results, converged


def _first_greatest(
    values: np.ndarray, ranks: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the argmax of each row, breaking ties by highest rank."""
    argmax = values.argmax(axis=1)
    row_max = values.take(flat_idx := starts + argmax)
    values.put(flat_idx, -np.inf)
    tied = np.flatnonzero(~(values.take(starts + values.argmax(axis=1)) < row_max))
    values.put(flat_idx, row_max)
    if len(tied):
        argmax[tied] = (
            (values.take(tied, axis=0) == row_max[tied, None])
            * ranks.take(tied, axis=0)
        ).argmax(axis=1)
    return argmax
