"""hitlog: access-log analytics on Spark.

Turns web-server access-log lines into analysis-ready and model-ready tables:
parse lines and set bad ones aside, add each client's country, measure the gaps
between requests, group requests into sessions, clean and profile the result,
scale and one-hot encode features, rank sessions, and train and apply
classifiers with Spark ML.  Every step is a plain function from DataFrame to
DataFrame, so jobs chain with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
