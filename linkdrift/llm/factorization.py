"""A factorization machine for sparse rows (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a low-dimensional latent vector. Each pair of co-occurring features adds the
dot product of their latent vectors to the logit. A row's pairwise interactions are summed in linear time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from linkdrift.llm.arrays import sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix in COO format, sorted by row: `values[i]` is at row `rows[i]` and column `features[i]`."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    count: int

    def bounds(self) -> np.ndarray:
        """Return the start offset of each row, followed by the end offset of the last row."""
        return np.searchsorted(self.rows, np.arange(self.count + 1))

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        offsets = self.bounds()
        row_sums = np.zeros(self.count)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        row_sums[nonempty_rows] = np.add.reduceat(entry_values, offsets[nonempty_rows])
        return row_sums


@dataclass(frozen=True)
class Training:
    """Hyperparameters for mini-batch Adam on log loss, with L2 penalties (Gaussian priors) on weights and factors."""

    rank: int = 4
    steps: int = 300
    batch_rows: int = 2_000
    learning_rate: float = 0.3
    weight_penalty: float = 0.001
    factor_penalty: float = 0.05
    seed: int = 0


@dataclass
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        gradient_fns: list[Callable],
        prior_odds: float,
        num_features: int,
        config: Training,
    ) -> "FactorizationMachine":
        """Train a model. Each of `gradient_fns` maps the model to its `gradients` on one local or remote mini-batch."""
        factors = np.random.default_rng(config.seed).normal(
            0, 0.03, (config.rank, num_features)
        )
        model = cls(
            np.log([prior_odds]),
            np.zeros(num_features, np.float32),
            factors.astype(np.float32),
        )
        params = model.bias, model.weights, model.factors
        penalties = 0.01, config.weight_penalty, config.factor_penalty
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step, gradient_fn in zip(range(1, config.steps + 1), cycle(gradient_fns)):
            lr = config.learning_rate * min(1.0, 2 * (1 - step / (config.steps + 1)))
            grads = gradient_fn(model)
            for param, grad, penalty, (exp_avg, exp_avg_sq) in zip(
                params, grads, penalties, moments
            ):
                grad = len(gradient_fns) * grad + penalty * param
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.05 * (grad**2 - exp_avg_sq)
                param -= (
                    lr
                    * (exp_avg / (1 - 0.9**step))
                    / (np.sqrt(exp_avg_sq / (1 - 0.95**step)) + 1e-8)
                )
        return model

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        return self._forward(examples)[0]

    def _forward(self, examples: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-row probabilities and factor sums. The pairwise term is (square of sum - sum of squares) / 2."""
        _, features, values, _ = examples
        factor_sums = [
            examples.total(factor.take(features) * values) for factor in self.factors
        ]
        unary_terms = (
            self.weights.take(features)
            - 0.5 * np.square(self.factors).sum(axis=0).take(features) * values
        ) * values
        return (
            sigmoid(
                self.bias
                + examples.total(unary_terms)
                + 0.5 * sum(map(np.square, factor_sums))
            ),
            factor_sums,
        )

    def gradients(
        self, examples: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probabilities, factor_sums = self._forward(examples)
        errors = probabilities - labels
        row_lengths = np.diff(examples.bounds())

        def sum_by_feature(
            per_row: np.ndarray, values: np.ndarray = examples.values
        ) -> np.ndarray:
            per_feature = np.zeros_like(self.weights)
            np.add.at(
                per_feature,
                examples.features,
                per_row.astype(per_feature.dtype).repeat(row_lengths) * values,
            )
            return per_feature

        interaction_grads = np.reshape(
            [sum_by_feature(errors * factor_sum) for factor_sum in factor_sums],
            self.factors.shape,
        )
        self_interaction_grads = self.factors * sum_by_feature(
            errors, examples.values**2
        )
        return (
            errors.sum(),
            sum_by_feature(errors),
            interaction_grads - self_interaction_grads,
        )
