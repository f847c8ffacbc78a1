"""Prepare weather time series for rainfall forecasting with Apache Spark."""

from seriesprep.series import Series

__all__ = ["Series"]
__version__ = "0.1.0"
