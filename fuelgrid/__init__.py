"""fuelgrid: fleet telemetry cleaning and fuel-rate modelling on Spark.

Raw per-vehicle CSV exports become regular per-vehicle time series
(bucketing, signal alignment, bounded gap filling, counter-reset masking,
outlier removal); regressors predicting fuel rate from speed and
acceleration are trained on pooled vehicles and scored per held-out vehicle.
Every step is a DataFrame transformation over the whole fleet at once: the
vehicle is a partition key, never a loop variable.
"""

__all__ = ["session"]
