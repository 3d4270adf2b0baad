"""Saving fitted models to a shared folder, and loading them.

Each model has a folder of versions, of which the newest complete one counts, so a
model can be saved again to the same place while others load it. A version holds the
settings as one JSON record. Whatever may be large lies beside it: the cells of a grid of trees and
a neighbour search's training rows as Parquet, MLlib stages in their own format.
Nothing outside the folder is needed to load a model.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from fuelgrid.models.catalog import RenamedModel
from fuelgrid.models.grid import GridModel
from fuelgrid.models.knn import KNNModel
from fuelgrid.models.linear import FittedLinear, LinearFit
from fuelgrid.models.mlp import MLPModel
from fuelgrid.models.scaling import StandardizedModel, ZScoreModel
from fuelgrid.sources.versions import commit_version, last_commit


def save(spark: SparkSession, model, path: str) -> None:
    """Write any fitted model of this package to ``path``, in place of one saved there before."""
    version = uuid.uuid4().hex
    _write(spark, model, f"{path}/versions/{version}")
    commit_version(spark, path, version)


def load(spark: SparkSession, path: str):
    """The model that :func:`save` last wrote to ``path``."""
    version = last_commit(spark, path)[1]
    if version is None:
        raise FileNotFoundError(f"no model is saved in {path}")
    return _read(spark, f"{path}/versions/{version}")


def _write(spark: SparkSession, model, path: str) -> None:
    settings = {}
    if isinstance(model, PipelineModel):
        model.save(f"{path}/pipeline")
    elif isinstance(model, StandardizedModel):
        model.scaler.save(f"{path}/scaler")
        _write(spark, model.model, f"{path}/model")
    elif isinstance(model, RenamedModel):
        _write(spark, model.fitted, f"{path}/model")
    elif isinstance(model, FittedLinear):
        settings = asdict(model.fit_)
    elif isinstance(model, MLPModel):
        settings = {"weights": model.weights.tolist(), "sizes": model.sizes,
                    "features": model.features}
    elif isinstance(model, KNNModel):
        settings = {"k": model.k, "features": model.features, "label": model.label,
                    "keys": model.keys, "salt": model.salt, "start_shrink": model.start_shrink}
        model.train.select(*model.features, model.label, *model.keys).write.parquet(f"{path}/rows")
    elif isinstance(model, GridModel):
        settings = {"splits": [s.tolist() for s in model.splits], "features": model.features}
        cells = pd.DataFrame({"cell": np.arange(len(model.values)), "value": model.values})
        spark.createDataFrame(cells).write.parquet(f"{path}/cells")
    else:
        raise TypeError(f"can't save a {type(model).__name__}")
    record = json.dumps({"kind": type(model).__name__, "settings": settings})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(f"{path}/settings")


def _read(spark: SparkSession, path: str):
    record = json.loads(spark.read.text(f"{path}/settings").first()[0])
    kind, settings = record["kind"], record["settings"]
    if kind == "PipelineModel":
        return PipelineModel.load(f"{path}/pipeline")
    if kind == "StandardizedModel":
        return StandardizedModel(ZScoreModel.load(f"{path}/scaler"), _read(spark, f"{path}/model"))
    if kind == "RenamedModel":
        return RenamedModel(_read(spark, f"{path}/model"))
    if kind == "FittedLinear":
        return FittedLinear(LinearFit(**settings | {"coef": tuple(settings["coef"])}))
    if kind == "MLPModel":
        return MLPModel(**settings | {"weights": np.array(settings["weights"])})
    if kind == "KNNModel":
        return KNNModel(spark.read.parquet(f"{path}/rows"), **settings)
    if kind == "GridModel":
        # One value for each cell of the grid, whatever the training rows were.
        cells = spark.read.parquet(f"{path}/cells").toPandas().sort_values("cell")
        return GridModel(settings["splits"], cells["value"].to_numpy(), settings["features"])
    raise ValueError(f"unknown kind of model {kind!r} in {path}")
