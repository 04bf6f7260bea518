"""cyclotab: Spark jobs that recover, clean, resolve, profile and enrich an
equipment registry (a list of cyclotrons by country, city, facility,
manufacturer, model and proton energy).

Every job is a ``DataFrame -> DataFrame`` transformation or a function of
``(spark, data_dir)`` that reads the registry tables from ``data_dir``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
