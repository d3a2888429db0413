"""Base classes and persistence helpers for custom `pyspark.ml` stages."""

import base64
import io
import logging
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession

from rentlens.session import make_temp_path
from rentlens.sources import storage, tables

log = logging.getLogger(__name__)


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter."""
    return Param(Params._dummy(), name, doc)


class _DirectWriter(DefaultParamsWriter):
    """Writes Spark's standard single-line metadata file without launching a Spark job."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        storage.create_text_file(
            self.sparkSession, f"{path}/metadata/part-00000", metadata
        )


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all its state in params, so it can be saved on its own or in a `PipelineModel`."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**kwargs)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def write(self) -> DefaultParamsWriter:
        return _DirectWriter(self)


class _TableWriter(_DirectWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table.write.parquet(f"{path}/table")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "TableStage":
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage


class TableStage(Stage):
    """A stage that also holds a `table` of any size, saved as Parquet alongside the params."""

    def __init__(self, table: DataFrame | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


def serialize_array(array: np.ndarray) -> str:
    """Serialize an array losslessly to a base64 string that can be stored in a param."""
    buffer = io.BytesIO()
    np.save(buffer, np.ascontiguousarray(array))
    return base64.b64encode(buffer.getvalue()).decode("ascii")


def deserialize_array(encoded: str) -> np.ndarray:
    """Decode an array produced by `serialize_array`."""
    return np.load(io.BytesIO(base64.b64decode(encoded)))


def save_stage(spark: SparkSession, stage: MLWritable, path: str, **note: Any) -> None:
    """Publish a stage or a whole `PipelineModel` at `path`, superseding any earlier version."""
    tables.publish_version(spark, path, stage.write().session(spark).save, **note)


def load_stage(spark: SparkSession, stage_class: type, path: str) -> Any:
    """Load the latest version published by `save_stage` as an instance of `stage_class`."""
    return (
        stage_class.read()
        .session(spark)
        .load(tables.require_current_version(spark, path).locations[0])
    )


def fit_and_save(estimator: Estimator, df: DataFrame, path: str | None = None) -> Model:
    """Fit an estimator and publish the model for reuse, by default in the session's shared directory."""
    model = estimator.fit(df)
    path = path or make_temp_path(df.sparkSession, type(model).__name__)
    save_stage(df.sparkSession, model, path)
    log.info("Saved the fitted %s under %s", type(model).__name__, path)
    return model
