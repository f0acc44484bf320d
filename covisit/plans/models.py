"""Save and load trained model artifacts for later scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from covisit.operators.als import USER_FACTOR_SCHEMA
from covisit.operators.numbering import DICTIONARY_SCHEMA, new_dictionary_entries
from covisit.operators.segments import Centres
from covisit.operators.svd import (
    FACTOR_SCHEMA,
    FactorModel,
    fold_in,
    truncated_svd,
    user_profiles,
)
from covisit.session import run_concurrently, create_small_df
from covisit.settings import FACTOR_RANK
from covisit.sources.versioned import VersionedTable

_SCHEMAS = {
    "dictionaries": DICTIONARY_SCHEMA,
    "svd_factors": f"{FACTOR_SCHEMA}, singular_values array<double>",
    "svd_user_profiles": "user_id string, profile array<double>",
    "implicit_user_factors": USER_FACTOR_SCHEMA,
    "implicit_item_factors": FACTOR_SCHEMA,
    "rank_weights": "feature string, weight double",
    "segment_centres": "segment int, centre array<double>",
}


class ModelStore:
    """A directory with one versioned table per model artifact. Saving an artifact overwrites its table."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def table(self, name: str) -> VersionedTable:
        """Return the artifact table with the given name."""
        return VersionedTable(self._spark, f"{self._root}/{name}", _SCHEMAS[name])

    def extend_dictionaries(self, visits: DataFrame) -> DataFrame:
        """Assign the next available indices to unseen users and items, and return the appended entries."""
        table = self.table("dictionaries")
        entries = new_dictionary_entries(
            visits, table.read() if table.current() else None
        )
        table.append(entries)
        return entries

    def save_svd(self, model: FactorModel) -> None:
        """Save the factors and their singular values in a single write."""
        singular_values = lit(model.singular_values)
        self.table("svd_factors").replace(
            model.factors.withColumn("singular_values", singular_values),
            _model_fingerprint(model),
        )

    def load_svd(self) -> FactorModel:
        """Load the saved SVD model, raising `LookupError` if there is no committed version."""
        table = self.table("svd_factors")
        if not table.current():
            raise LookupError(f"there is no finished model at {self._root}")
        factors = table.read()
        first_row = factors.select("singular_values").first()
        return FactorModel(
            factors.drop("singular_values"), first_row[0] if first_row else []
        )

    def train_for_fold_in(self, visits: DataFrame, rank: int = FACTOR_RANK) -> None:
        """Fit a truncated SVD to the visits and save it with `save_for_fold_in`."""
        self.save_for_fold_in(visits, truncated_svd(visits, rank))

    def save_for_fold_in(self, visits: DataFrame, model: FactorModel) -> None:
        """Save the components with positive singular values and the corresponding user profiles."""
        model = model.without_zeros()
        run_concurrently(
            self._spark,
            lambda: self.save_svd(model),
            lambda: self.table("svd_user_profiles").replace(
                user_profiles(visits, model), _model_fingerprint(model)
            ),
        )

    def load_for_fold_in(self) -> tuple[FactorModel, DataFrame]:
        """Load the SVD model and user profiles, raising `LookupError` unless both come from the same training run."""
        model = self.load_svd()
        profiles = self.table("svd_user_profiles")
        if not profiles.ends_with(_model_fingerprint(model)):
            raise LookupError(
                f"the factors at {self._root} have no finished user profiles"
            )
        return model, profiles.read()

    def fold_in(self, visits: DataFrame) -> DataFrame:
        """Compute factors for items missing from the saved model, leaving existing factors unchanged."""
        return fold_in(visits, *self.load_for_fold_in())

    def save_implicit(
        self, user_factors: DataFrame, item_factors: DataFrame
    ) -> list[DataFrame]:
        """Save both factor tables of an implicit-feedback model, and return them as written."""
        return run_concurrently(
            self._spark,
            lambda: self.table("implicit_user_factors").replace(user_factors),
            lambda: self.table("implicit_item_factors").replace(item_factors),
        )

    def save_rank_weights(self, weights: dict[str, float]) -> DataFrame:
        """Save one weight per feature, and return the table."""
        return self._save_mapping("rank_weights", weights)

    def load_rank_weights(self) -> dict[str, float]:
        """Load the saved ranking weights, keyed by feature."""
        return dict(self.table("rank_weights").read().collect())

    def save_centres(self, centres: Centres) -> DataFrame:
        """Save one cluster centre per segment, and return the table."""
        return self._save_mapping("segment_centres", centres)

    def load_centres(self) -> Centres:
        """Load the saved cluster centres for use with `segments.nearest_segment`."""
        return dict(sorted(self.table("segment_centres").read().collect()))

    def _save_mapping(self, name: str, mapping: dict) -> DataFrame:
        return self.table(name).replace(
            create_small_df(self._spark, mapping.items(), _SCHEMAS[name])
        )


def _model_fingerprint(model: FactorModel) -> str:
    """Hash the singular values to identify tables saved from the same decomposition."""
    return f"{hash(tuple(model.singular_values)) % 2**64:016x}"
