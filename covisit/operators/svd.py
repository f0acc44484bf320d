"""Item factors from a truncated singular value decomposition (SVD) of the binary user-item matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zip_with

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.vectors import aggregate_vector, dot
from covisit.operators.lanczos import (
    CONVERGED,
    ConvergenceCriteria,
    compute_singular_vectors,
)
from covisit.operators.skew import prefilter_by_key_hash, salted_join
from covisit.operators.visit_matrix import VisitMatrix, identity_response
from covisit.scratch import materialize
from covisit.session import create_small_df
from covisit.settings import FACTOR_RANK

FACTOR_SCHEMA = "city int, project int, factors array<double>"

# Items disconnected from the leading factors in the user-item graph should have zero vectors.
# The numerical noise that the iteration leaves in those vectors has a norm below this threshold.
_NOISE_LENGTH = 1e-12


class TrainingData(NamedTuple):
    """A model's training `visits`, with functions that multiply the visit matrix by item factors.

    `own_sums` uses the model's factors; `other_sums` takes any factor table and its rank.
    Both return `(user_id, factors)`.
    """

    visits: DataFrame
    own_sums: Callable[[], DataFrame]
    other_sums: Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class FactorModel:
    """An item factor table `(city, project, factors)` and its singular values in descending order."""

    factors: DataFrame
    singular_values: list[float]
    training: TrainingData | None = None

    @property
    def rank(self) -> int:
        """The number of factors per item."""
        return len(self.singular_values)

    def truncated(self, rank: int) -> FactorModel:
        """Return a model with only the leading `rank` components."""
        factors = self.factors.withColumn("factors", F.slice("factors", 1, rank))
        return FactorModel(factors, self.singular_values[:rank], self.training)

    def without_zeros(self) -> FactorModel:
        """Drop components with a zero singular value, since their directions are arbitrary."""
        return self.truncated(sum(value > 0 for value in self.singular_values))


def truncated_svd(
    visits: DataFrame,
    rank: int = FACTOR_RANK,
    accuracy: ConvergenceCriteria = CONVERGED,
) -> FactorModel:
    """Compute item factors from the top `min(rank, items)` right singular vectors. Signs are arbitrary."""
    with VisitMatrix(visits) as matrix:
        if not matrix.n_visits:
            return FactorModel(
                create_small_df(visits.sparkSession, [], FACTOR_SCHEMA), []
            )
        vectors, coefficients, singular_values = compute_singular_vectors(
            matrix, rank, accuracy
        )
        factors = matrix.settled(
            vectors, lambda rows: _zero_negligible_factors(rows @ coefficients)
        )
    own_sums = partial(
        matrix.user_factors, factors, identity_response, identity_response
    )
    training = TrainingData(visits, own_sums, partial(matrix.times, factors))
    return FactorModel(
        materialize(matrix.item_factors(factors), "factors"),
        singular_values.tolist(),
        training,
    )


def _zero_negligible_factors(factors: np.ndarray) -> np.ndarray:
    return np.where(
        np.linalg.norm(factors, axis=1, keepdims=True) < _NOISE_LENGTH, 0, factors
    )


def user_profiles(visits: DataFrame, model: FactorModel) -> DataFrame:
    """Return each user's contribution to the factors of an item they visit, as `(user_id, profile)`.

    A profile is the sum of the user's item factors divided by the squared singular values, which
    must all be positive.
    """
    squared_values = lit([value**2 for value in model.singular_values]).cast(
        "array<double>"
    )
    return _user_sums(visits, model).select(
        "user_id", zip_with("sums", squared_values, lambda x, s: x / s).alias("profile")
    )


def explained_energy(
    visits: DataFrame, model: FactorModel, training: TrainingData | None = None
) -> float:
    """Return the squared Frobenius norm of the product of the visit matrix and the model's factors.

    Items missing from the model count as zeros. Pass the `training` data of another model fitted on
    the same visits to reuse its matrix and avoid a join.
    """
    return (
        _user_sums(visits, model, training)
        .agg(F.sum(dot("sums", "sums", model.rank)))
        .first()[0]
        or 0.0
    )


def _user_sums(
    visits: DataFrame, model: FactorModel, training: TrainingData | None = None
) -> DataFrame:
    """Sum item factors per user, reusing the visit matrix if available: a join shuffles a vector per visit."""
    if model.training and model.training.visits is visits:
        return model.training.own_sums().select(
            "user_id", F.slice("factors", 1, model.rank).alias("sums")
        )
    if training and training.visits is visits and model.rank:
        return training.other_sums(model.factors, model.rank).toDF("user_id", "sums")
    sums = aggregate_vector("sum", "factors", model.rank).alias("sums")
    return salted_join(visits, model.factors, ITEM_COLUMNS).groupBy("user_id").agg(sums)


def fold_in(visits: DataFrame, model: FactorModel, profiles: DataFrame) -> DataFrame:
    """Compute `factors` for visited items missing from the model, from the profiles of their `known_users`."""
    new_items = materialize(
        visits.select(*ITEM_COLUMNS)
        .distinct()
        .exceptAll(model.factors.select(*ITEM_COLUMNS)),
        "new-items",
    )
    new_item_visits = materialize(
        salted_join(
            prefilter_by_key_hash(visits, new_items, ITEM_COLUMNS),
            new_items,
            ITEM_COLUMNS,
            "left_semi",
        ),
        "new-visits",
    )
    return (
        salted_join(
            new_item_visits,
            prefilter_by_key_hash(profiles, new_item_visits, ["user_id"]),
            ["user_id"],
            "left",
        )
        .groupBy(*ITEM_COLUMNS)
        .agg(
            count("profile").alias("known_users"),
            aggregate_vector("sum", "profile", model.rank).alias("factors"),
        )
        .withColumn("factors", expr("transform(factors, x -> coalesce(x, 0D))"))
    )
