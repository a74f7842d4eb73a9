"""Models trained on the source data with Spark.

Each job takes a new `target` directory, writes its model to `<target>/model` and a table of
evaluation metrics to `<target>/quality`, and returns its predictions.
"""
