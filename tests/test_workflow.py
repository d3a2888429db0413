"""Tests for the six pipeline stages and the CLI, using synthetic data for a small town."""

import math
import random
from dataclasses import replace
from pathlib import Path

import pytest
import yaml
from rentlens.plans.ingest import LandingTable
from rentlens.settings import Settings, read_settings
from rentlens.sources.tables import read_json_document, read_table
from tests.support import make_sighting


def _make_random_listing(rng: random.Random, listing_id: int) -> dict:
    bedrooms = rng.randint(1, 4)
    coordinates = {
        "latitude": rng.uniform(51.495, 51.515),
        "longitude": rng.uniform(-0.145, -0.115),
    }
    return make_sighting(
        listing_id,
        bedrooms=bedrooms,
        coordinates=coordinates,
        price=f"£{600 * bedrooms + rng.randint(0, 99)} pcm",
    )


def test_example_settings_match_defaults(spark):
    example = read_settings(
        spark, str(Path(__file__).parent.parent / "settings.example.yaml")
    )
    assert example == Settings(example.paths)
