"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The jobs compose the operators of :mod:`tidewatch.operators` over the project's tables
(``flow_lake``, ``flow_scores``, ``model_versions`` and the others). Where a job's result can be
stated in plain SQL, the statement lives in ``plans/sql/<job>.sql`` and the tests compare the two.
"""
