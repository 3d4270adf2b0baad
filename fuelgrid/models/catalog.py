"""Candidate regressors built from ``model_specs`` rows.

Each spec names a family and its settings; ``scaled`` says whether the
model sees z-scored features (fitted on training rows only) or raw ones.
"""

from __future__ import annotations

from fuelgrid.models import linear, trees
from fuelgrid.models.extra_trees import ExtraTreesRegressor
from fuelgrid.models.knn import KNNRegressor
from fuelgrid.models.mlp import MLPRegressor
from fuelgrid.models.scaling import Standardized

RAW = ("speed", "acceleration")
SCALED = ("speed_z", "acceleration_z")

# Kinds of linear fits and the names that model_specs gives them.
LINEAR_KINDS = {"Linear Regression": "linear", "Ridge": "ridge", "Lasso": "lasso"}


def _get(spec, key, default):
    value = spec.get(key)
    return default if value is None or value != value else value


def build(spec: dict, seed: int = 42):
    """An estimator for one ``model_specs`` row (as a dict)."""
    name = spec["model_name"]
    family = spec["family"]
    scaled = bool(spec["scaled"])
    feats = SCALED if scaled else RAW
    if family == "linear" and name in LINEAR_KINDS:
        model = linear.LinearEstimator(LINEAR_KINDS[name], _get(spec, "alpha", None))
        return Standardized(_Renamed(model)) if scaled else model
    if family == "tree":
        return trees.decision_tree(int(_get(spec, "max_depth", 10)), seed, scaled)
    if family == "forest" and name == "Extra Trees":
        model = ExtraTreesRegressor(int(_get(spec, "n_trees", 100)),
                                    int(_get(spec, "max_depth", 10)), seed, features=feats)
    elif family == "forest" and name == "Random Forest":
        return trees.random_forest(int(_get(spec, "n_trees", 100)),
                                   int(_get(spec, "max_depth", 10)), seed, scaled)
    elif family == "boosting":
        return trees.gradient_boosting(int(_get(spec, "n_trees", 100)),
                                       int(_get(spec, "max_depth", 5)),
                                       float(_get(spec, "learning_rate", 0.1)), scaled)
    elif family == "neighbours":
        model = KNNRegressor(int(_get(spec, "k_neighbours", 5)), features=feats)
    elif family == "neural":
        hidden = spec.get("hidden_layers") or (50, 25)
        model = MLPRegressor(tuple(int(h) for h in hidden), float(_get(spec, "alpha", 1e-4)),
                             int(_get(spec, "max_iter", 500)), seed, features=feats)
    else:
        raise ValueError(f"unknown model {name!r} of family {family!r}")
    return Standardized(model) if scaled else model


class _Renamed:
    """A linear estimator reading the z-scored columns under the raw names."""

    def __init__(self, model):
        self.model = model

    def fit(self, train):
        renamed = train.drop(*RAW).withColumnsRenamed(dict(zip(SCALED, RAW)))
        return RenamedModel(self.model.fit(renamed))


class RenamedModel:
    def __init__(self, fitted):
        self.fitted = fitted

    def transform(self, df):
        raw = df.withColumnsRenamed(dict(zip(RAW, ["_raw_speed", "_raw_acceleration"])))
        renamed = raw.withColumnsRenamed(dict(zip(SCALED, RAW)))
        out = self.fitted.transform(renamed)
        return out.withColumnsRenamed(dict(zip(RAW, SCALED))).withColumnsRenamed(
            {"_raw_speed": RAW[0], "_raw_acceleration": RAW[1]})
