"""footfall: behavioural features of a shopping-mall loyalty app, computed with Spark.

The app's raw logs (receipt scans, push tokens, coupon unlocks, games, clicks,
gems, referrals and customer profiles) become one row of features per
customer, plus summaries, audits, point-in-time snapshots and streaming
versions of the scan features.

Layout:

* ``footfall.sources``   schema-checked readers and table writers
* ``footfall.functions`` Column -> Column functions (parsing, calendars, rounding)
* ``footfall.operators`` DataFrame -> DataFrame operators (cutoffs, code counts, top-k, block joins)
* ``footfall.plans``     the feature and report plans, DataFrames in and out
* ``footfall.streaming`` incremental versions of scan jobs on Structured Streaming
* ``footfall.jobs``      runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
