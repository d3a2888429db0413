"""Fitted encoders and rent models, implemented as `pyspark.ml` pipeline stages."""
