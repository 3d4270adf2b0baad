"""Z-score standardisation with training mean and population deviation.

MLlib's ``StandardScaler`` divides by the sample deviation and does not
centre by default, so this small estimator is used instead. Its statistics
come from one aggregate over the training rows; a zero deviation counts as
1. The fitted model is a pipeline stage and saves with the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ZScoreParams(HasInputCols, HasOutputCols):
    pass


class ZScoreModel(Model, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies (x - mean) / std column by column."""

    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations (0 -> 1)",
                 TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, out, m, s in zip(self.getInputCols(), self.getOutputCols(),
                                self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            cols[out] = (F.col(c) - F.lit(m)) / F.lit(s)
        return dataset.withColumns(cols)


class ZScore(Estimator, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of :class:`ZScoreModel`."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ZScoreModel:
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        if row[0] is None:
            raise ValueError("no training rows")
        means = [float(row[f"m_{c}"]) for c in cols]
        stds = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in cols]
        return ZScoreModel(inputCols=cols, outputCols=self.getOutputCols(),
                           means=means, stds=stds)


class Standardized:
    """Any estimator fitted on z-scored speed and acceleration.

    The scaler is fitted on the training rows only and applied unchanged to
    every scored row.
    """

    def __init__(self, estimator, features=("speed", "acceleration")):
        self.estimator = estimator
        self.features = list(features)

    def fit(self, train: DataFrame) -> "StandardizedModel":
        scaler = ZScore(inputCols=self.features,
                        outputCols=[f"{c}_z" for c in self.features]).fit(train)
        return StandardizedModel(scaler, self.estimator.fit(scaler.transform(train)))


class StandardizedModel:
    def __init__(self, scaler: ZScoreModel, model):
        self.scaler = scaler
        self.model = model

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.scaler.transform(df))
