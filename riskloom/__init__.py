"""Payment-risk analytics on Spark: validation, features, models, intake, reviews and reports."""

__version__ = "1.0.0"
