"""Shared parts of the classifiers: bounded samples of labelled rows and a logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_sample(rows: DataFrame, label: str, per_class: int | dict, *key: str) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, or all where there are fewer.

    ``per_class`` is one number, or one for each value.

    A hash of the ``key`` columns chooses, so reruns and other partitions give
    the same rows. The values of ``label`` must be few: their counts are collected.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    place = F.abs(F.xxhash64(*key, F.lit("sample")) / 2.0**63)
    chosen: Column = F.lit(False)
    for value, n in sorted(counts.items()):
        wanted = per_class[value] if isinstance(per_class, dict) else per_class
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place <= wanted / n))
    return rows.where(chosen)


def fit_logistic(features: np.ndarray, rows: np.ndarray, values: np.ndarray, target: np.ndarray, size: int,
                 importance: np.ndarray | float = 1.0, penalty: float = 1e-3, steps: int = 300, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, fitted with Adam.

    Entry i says that row ``rows[i]`` has ``values[i]`` at ``features[i]``;
    ``target`` holds each row's probability of being positive, ``importance``
    how much it counts.
    """
    n = max(1, len(target))
    weights = np.zeros(size + 1)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(rows, values * weights[features], len(target))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * importance
        slope = np.append(np.bincount(features, values * error[rows], size), error.sum()) / n
        slope[:-1] += penalty * weights[:-1]
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])
