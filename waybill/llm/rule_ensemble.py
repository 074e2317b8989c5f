"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) that Spark evaluates natively.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
conditions. L1-regularized (lasso) logistic regression then shrinks most rule weights to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.sql import quote_identifier, literal

Features = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{quote_identifier(self.feature)} {'>' if self.above else '<='} {literal(self.threshold)}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the feature columns."""
        terms = [
            f"if({' AND '.join(map(str, rule))}, {literal(weight)}, 0D)"
            for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-{_balanced_sum([literal(self.intercept), *terms])}))"
        )


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    sparsity: float = 0.1,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. If a class is missing, it has only the smoothed prior.

    The L1 penalty is `sparsity / sqrt(n_rows)`, since sampling noise shrinks at that rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if labels.all() or not labels.any():
        return RuleEnsemble(prior, {})

    # Deduplicate rules with identical or complementary row masks, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, prior, n_trees, depth), key=len
    ):
        mask = _evaluate_rule(rule, features)
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    penalty = sparsity / np.sqrt(len(labels))
    intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize mean log loss plus `penalty` times their L1 norm.

    The design matrix has one row per predictor. The first row is the all-ones intercept term and
    is not penalized. Each Newton step is solved by coordinate descent, then halved until it lowers
    the objective (backtracking line search).
    """
    design = design.astype(np.float32)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (weights.astype(np.float32) @ design).astype(float)

    def objective(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            + penalty * np.abs(weights[1:]).sum()
        )

    weights = np.zeros(len(design))
    for _ in range(25):
        probs = _sigmoid(compute_logits(weights))
        variances = np.maximum(probs * (1 - probs), 1e-6).astype(np.float32)
        hessian = ((design * variances) @ design.T).astype(float) / len(labels)
        gradient = (design @ (probs - labels).astype(np.float32)).astype(float) / len(
            labels
        )
        step = _coordinate_descent(hessian, gradient, weights, penalty) - weights
        prev_loss = objective(weights)
        while objective(weights + step) > prev_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
        if prev_loss - objective(weights) < 1e-6:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic. Solving for the intercept centers the rule features."""
    means = hessian[0] / hessian[0, 0]
    centered_hess = hessian - np.outer(means, hessian[0])
    centered_grad = gradient - means * gradient[0]
    weights = initial_weights.copy()
    for _ in range(200):
        prev_weights = weights.copy()
        for j in 1 + np.flatnonzero(
            ((weights != 0) | (np.abs(centered_grad) > penalty))[1:]
        ):
            curvature = max(centered_hess[j, j], 1e-12)
            unpenalized = curvature * weights[j] - centered_grad[j]
            new_weight = (
                np.sign(unpenalized) * max(abs(unpenalized) - penalty, 0) / curvature
            )
            centered_grad += centered_hess[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    weights[0] -= gradient[0] / hessian[0, 0] + means @ (weights - initial_weights)
    return weights


def _generate_boosted_rules(
    features: Features, labels: np.ndarray, prior: float, n_trees: int, depth: int
) -> Iterator[Rule]:
    """Yield the node paths of gradient-boosted trees, each fit on a random half of the features."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    logits = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        variances = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            sorted_rows = {
                name: sort_indices[name][node_mask[sort_indices[name]]]
                for name in sampled_features
            }
            split = (
                _find_best_split(features, sorted_rows, residuals, variances)
                if len(path) < depth
                else None
            )
            if split is None:
                newton_step = residuals[node_mask].sum() / (
                    variances[node_mask].sum() + 1
                )
                logits[node_mask] += _LEARNING_RATE * newton_step
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield (*path, condition)


def _find_best_split(
    features: Features,
    sorted_rows: Features,
    residuals: np.ndarray,
    variances: np.ndarray,
) -> Condition | None:
    """Return the highest-gain split, if any, with its threshold midway between adjacent values.

    `sorted_rows` maps each candidate feature to the node's row indices, sorted by that feature.
    """
    best_split, best_gain = None, 1e-6
    for name, rows in sorted_rows.items():
        values = features[name][rows]
        cum_residual = np.cumsum(residuals[rows])
        cum_variance = np.cumsum(variances[rows])
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits >= _MIN_LEAF_ROWS - 1) & (splits < len(rows) - _MIN_LEAF_ROWS)
        ]
        left_score = cum_residual[splits] ** 2 / (cum_variance[splits] + 1)
        right_score = (cum_residual[-1] - cum_residual[splits]) ** 2 / (
            cum_variance[-1] - cum_variance[splits] + 1
        )
        gains = (
            left_score + right_score - cum_residual[-1] ** 2 / (cum_variance[-1] + 1)
        )
        if gains.max(initial=0) > best_gain:
            low, high = values[splits[gains.argmax()] :][:2]
            threshold = min((low + high) / 2, np.nextafter(high, low))
            best_split = Condition(name, True, float(threshold))
            best_gain = gains.max()
    return best_split


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, which stays shallow even with hundreds of terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
