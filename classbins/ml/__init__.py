"""Binning stages for ``pyspark.ml`` pipelines, and classifiers on binned features."""
