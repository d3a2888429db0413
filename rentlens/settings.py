"""Batch pipeline settings, their defaults, and loading of overrides from YAML."""

from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields, is_dataclass
from typing import Any

import yaml
from pyspark.sql import SparkSession

from rentlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET_COLUMN
from rentlens.sources import storage

SEED = 42
CITY_CENTER = (51.5072, -0.1276)
PRICE_LIMIT = 10_000

# Property types common enough to be a category of their own.
COMMON_PROPERTY_TYPES = (
    "Flat",
    "Apartment",
    "Terraced",
    "House",
    "Semi-Detached",
    "Maisonette",
    "House Share",
    "Detached",
    "End of Terrace",
    "Penthouse",
    "Flat Share",
)


@dataclass(frozen=True)
class Paths:
    """Input paths and the output directory under which each stage publishes its result.

    Each input is either a Parquet table or source files: JSON scrapes (`raw`), GeoJSON (`boroughs`), KML
    (`fare_zones`) or shapefiles (`noise_contours`).
    """

    raw: str
    boroughs: str
    fare_zones: str
    noise_contours: str
    output: str

    def result(self, name: str) -> str:
        """Return the output path for the result `name`."""
        return f"{self.output}/{name}"


@dataclass(frozen=True)
class EnrichmentRules:
    """City center (latitude, longitude), grid size and outlier thresholds. `None` disables a threshold."""

    center: tuple[float, float] = CITY_CENTER
    cell_edge_degrees: float = 0.0018
    price_below: int | None = PRICE_LIMIT
    max_station_miles: float | None = 2.0
    max_bedrooms: int | None = None
    max_bathrooms: int | None = None
    require_added_on: bool = False
    property_types: tuple[str, ...] = COMMON_PROPERTY_TYPES


@dataclass(frozen=True)
class Features:
    """Feature and target columns for the tree model."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    target: str = TARGET_COLUMN

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


@dataclass(frozen=True)
class TreeSearch:
    """Size and inclusive parameter ranges of the tree model's random hyperparameter search.

    `max_trees` caps the number of trees in each search fit, for a trial run or to meet a time budget.
    `trees_per_step` reduces the number of passes those fits need. Neither applies to the final model.
    """

    candidates: int = 20
    folds: int = 5
    trees: tuple[int, int] = (500, 1999)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    depth: tuple[int, int] = (4, 11)
    l2_penalty: tuple[float, float] = (0.01, 10.0)
    bagging_temperature: tuple[float, float] = (0.0, 1.0)
    max_trees: int | None = None
    trees_per_step: int = 1


@dataclass(frozen=True)
class Settings:
    """Top-level pipeline configuration, from raw scrapes to model evaluation."""

    paths: Paths
    seed: int = SEED
    test_share: float = 0.2
    enrichment: EnrichmentRules = EnrichmentRules()
    features: Features = Features()
    search: TreeSearch = TreeSearch()


class SettingsError(ValueError):
    """Raised when a settings file has an unknown key or is missing a required one."""


def _build_dataclass(cls: type, values: Mapping[str, Any]) -> Any:
    field_types = {field.name: field.type for field in fields(cls)}
    unknown = sorted(set(values) - set(field_types))
    if unknown:
        raise SettingsError(f"Unknown settings in {cls.__name__}: {', '.join(unknown)}")
    missing = [
        field.name
        for field in fields(cls)
        if field.default is MISSING and field.name not in values
    ]
    if missing:
        raise SettingsError(f"Missing settings in {cls.__name__}: {', '.join(missing)}")

    def convert(name: str, value: Any) -> Any:
        if is_dataclass(field_types[name]):
            return _build_dataclass(field_types[name], value or {})
        return tuple(value) if isinstance(value, list) else value

    return cls(**{name: convert(name, value) for name, value in values.items()})


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read a YAML or JSON settings file. Omitted keys use their defaults; unknown keys raise an error."""
    return _build_dataclass(
        Settings, yaml.safe_load(storage.read_text(spark, path)) or {}
    )
