"""Fraud model training, verification, scoring and explainability."""
