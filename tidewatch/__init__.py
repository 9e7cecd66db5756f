"""tidewatch: threat-detection analytics for network flows and executable features on Spark.

The library lands flow messages in a partitioned Parquet lake, profiles and derives model
features, evaluates and calibrates classifiers from their score logs, turns declarative rules
and model scores into BLOCK / ALERT / ALLOW decisions, explains them with tree attributions and
similar past cases, and watches drift and model health. Every operator is a DataFrame
transformation (or a pyspark.ml estimator) so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
