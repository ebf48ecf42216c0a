"""carttrail: clickstream session analytics and online scoring on Apache Spark.

The package turns an e-commerce event log (views, carts, purchases grouped by
the shop into sessions) into per-session features, trains and evaluates
purchase-propensity and anomaly models with MLlib, scores event streams with
Structured Streaming, keeps dashboard metrics over the score log, and builds
user-level profiles, segments and churn predictions.

Layout:

* ``sources``   - readers and writers for the event log, raw CSV exports,
                  topic messages and the score log.
* ``functions`` - column-level helpers and distributed ranking primitives.
* ``operators`` - DataFrame -> DataFrame building blocks (features, samples,
                  evaluation, dashboard metrics, user profiles, models).
* ``plans``     - whole jobs taking ``(spark, data_dir)``; each reads the
                  tables it needs and returns its result as a DataFrame.
* ``streaming`` - Structured Streaming jobs over the topic and the score log.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
