"""Air-quality preparation, feature engineering, model training and forecasting on Spark."""

__version__ = "0.1.0"
