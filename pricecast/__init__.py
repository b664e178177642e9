"""Spark-native engine for commodity price analytics and forecasting.

The package turns raw board quotes, exchange rates and a price index into
cleaned quotes, monthly panels, model features, trained regressors, forecasts
and reports. Every operator takes and returns Spark DataFrames and works over
many series at once, keyed by ``series_id``.

Sub-packages:

* ``sources``   reading and typing raw tables, decoding text feeds, exports
* ``functions`` reusable column expressions (parsing, clamps, guarded ratios)
* ``operators`` roll-ups, window features, cleaning, profiling, evaluation
* ``plans``     composed jobs: training tables, model training, forecasting
* ``streaming`` incremental ingestion and continuously updated aggregates
"""

__version__ = "0.1.0"
