"""Read map layers, build the city's hexagonal grid, and spatially join listings to both."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    stack,
    transform,
    zeroifnull,
)

from rentlens.functions.categories import map_values
from rentlens.functions.geometry import bearing, point, swap_axes
from rentlens.functions.text import last_word
from rentlens.operators import quantiles, shapes
from rentlens.operators.geodesy import (
    reproject_layer_to_wgs84,
    reproject_points_to_wgs84,
    with_geodesic_miles,
)
from rentlens.operators.hexgrid import CELL, HexGrid
from rentlens.operators.lookups import Lookup
from rentlens.operators.overlay import find_intersecting_pairs
from rentlens.operators.spatial import TiledLayer, tile_layer
from rentlens.plans.inputs import NOISE_ATTRIBUTE, as_polygons
from rentlens.plans.sightings import (
    COORDINATE_COLUMNS,
    read_deduplicated_listings,
    rent,
)
from rentlens.session import checkpoint_dataframe, make_temp_path
from rentlens.settings import CITY_CENTER
from rentlens.sources.geojson import read_geojson
from rentlens.sources.kml import read_kml
from rentlens.sources.shapefile import read_shapefiles
from rentlens.sources.tables import read_input_table, write_table

GRID = HexGrid()
QUIET_NOISE_CLASS = "0"

# Colour scale values for noise classes and fare zones. Classes not listed here are omitted from the noise map.
NOISE_LEVELS = {
    QUIET_NOISE_CLASS: 20.0,
    "50.0-54.9": 50.0,
    "55.0-59.9": 55.0,
    "60.0-64.9": 60.0,
    "70.0-74.9": 70.0,
    ">=75.0": 80.0,
}
ZONE_LEVELS = {
    **{f"Zone {zone_number}": float(zone_number) for zone_number in range(1, 9)},
    "Zone 2/3": 2.5,
}

_COORDINATE_DECIMALS = 9


def tile_boroughs(boroughs_df: DataFrame) -> TiledLayer:
    """Tile the borough layer for point-in-polygon joins that add `borough_id` and `borough`."""
    return tile_layer(
        boroughs_df.select("borough_id", col("name").alias("borough"), "polygons")
    )


def tile_fare_zones(fare_zones_df: DataFrame) -> TiledLayer:
    """Tile the fare zone layer for point-in-polygon joins that add `zone_id` and a short `zone` label."""
    return tile_layer(
        fare_zones_df.select("zone_id", last_word("name").alias("zone"), "polygons")
    )


def with_distance_and_bearing(
    listings_df: DataFrame, center: tuple[float, float] = CITY_CENTER
) -> DataFrame:
    """Add the geodesic `distance_to_center` in miles, and `angle_from_center` in radians from north."""
    with_distance_df = with_geodesic_miles(listings_df, center, "distance_to_center")
    return with_distance_df.withColumn(
        "angle_from_center", bearing(center, col("latitude"), col("longitude"))
    )


def find_noise_intersections(
    noise_contours_df: DataFrame, grid: HexGrid = GRID
) -> DataFrame:
    """Reproject the noise contours from National Grid to WGS 84 and return the cells that each one intersects."""
    return grid.contacts(
        reproject_layer_to_wgs84(
            noise_contours_df.select("contour_id", "noise_class", "polygons")
        )
    )


def label_cells(
    boroughs_df: DataFrame,
    fare_zones_df: DataFrame,
    noise_contours_df: DataFrame,
    grid: HexGrid = GRID,
) -> DataFrame:
    """Return the cells centred in a borough, each with the loudest `noise_class` and lowest `zone_hex` it intersects.

    The three overlays are unioned and aggregated once, so partial aggregation combines a cell's many
    intersections before the shuffle.
    """
    city_cells_df = grid.cover(boroughs_df.select("borough_id", "polygons")).withColumn(
        "in_city", lit(True)
    )
    zone_cells_df = grid.contacts(fare_zones_df.select("zone_id", "name", "polygons"))
    noise_cells_df = find_noise_intersections(
        noise_contours_df.filter(col("noise_class").isNotNull()), grid
    )
    return (
        city_cells_df.unionByName(zone_cells_df, allowMissingColumns=True)
        .unionByName(noise_cells_df, allowMissingColumns=True)
        .groupBy(*CELL)
        .agg(
            bool_or("in_city").alias("in_city"),
            coalesce(F.max("noise_class"), lit(QUIET_NOISE_CLASS)).alias("noise_class"),
            F.min("name").alias("zone_hex"),
        )
        .filter("in_city")
        .drop("in_city")
    )


def _build_city_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GRID.cover(
        read_input_table(spark, tables_dir, "boroughs").select("borough_id", "polygons")
    )


def load_map_layers(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Load the borough, fare zone and noise contour tables, in that order."""
    return [
        read_input_table(spark, tables_dir, table_name)
        for table_name in ("boroughs", "fare_zones", "noise_contours")
    ]


def read_geojson_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the GeoJSON boundary and station files into one table of named points and shapes."""
    return read_geojson(read_input_table(spark, tables_dir, "map_files")).logged()


def read_kml_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the KML fare-zone files into one table of named shapes."""
    return read_kml(read_input_table(spark, tables_dir, "map_files")).logged()


def read_shapefile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the polygon shapefiles, with their attribute files, into one table of noise shapes."""
    records_df = read_shapefiles(
        read_input_table(spark, tables_dir, "map_files"), NOISE_ATTRIBUTE
    ).logged()
    return records_df.withColumnRenamed("attribute", "noise_class")


def listings_per_file_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the listings within each shape of the GeoJSON, KML and shapefile inputs."""

    def normalize_shapes(features_df: DataFrame, index_col: str) -> DataFrame:
        polygons_df = features_df.filter(col("polygons").isNotNull())
        return polygons_df.selectExpr(
            "file_name",
            f"{index_col} AS shape_no",
            "array(flatten(polygons)) AS polygons",
        )

    wgs84_df = normalize_shapes(
        read_geojson_layers(spark, tables_dir), "feature_no"
    ).union(normalize_shapes(read_kml_layers(spark, tables_dir), "placemark_no"))
    national_grid_df = normalize_shapes(
        as_polygons(read_shapefile_layers(spark, tables_dir)), "record_no"
    )
    shapes_df = checkpoint_dataframe(
        wgs84_df.union(reproject_layer_to_wgs84(national_grid_df))
    )
    counts_df = tile_layer(shapes_df).count_points(
        read_deduplicated_listings(spark, tables_dir, *COORDINATE_COLUMNS)
    )
    joined_df = shapes_df.join(counts_df, ["file_name", "shape_no"], "left")
    return joined_df.select(
        "file_name", "shape_no", zeroifnull("points").alias("listings")
    )


def reproject_noise_contours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproject every vertex of the noise layer from National Grid metres to WGS 84 degrees."""
    reprojected_df = reproject_points_to_wgs84(
        shapes.explode_vertices(read_input_table(spark, tables_dir, "noise_contours"))
    )
    return reprojected_df.selectExpr(
        "contour_id",
        *shapes.VERTEX_POSITION,
        "noise_class",
        "x AS longitude",
        "y AS latitude",
    )


def noise_shapes_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the noise layer as complete geometries in WGS 84 degrees, for overlay with the other layers."""
    contours_df = read_input_table(spark, tables_dir, "noise_contours")
    return contours_df.filter(col("polygons").isNull()).unionByName(
        reproject_layer_to_wgs84(contours_df)
    )


def swap_layer_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swap the x and y coordinates of the noise layer, for tools that expect the opposite axis order."""
    return read_input_table(spark, tables_dir, "noise_contours").withColumn(
        "polygons", swap_axes("polygons")
    )


def listings_in_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join each listing to the boroughs that contain it, keeping unmatched listings."""
    borough_layer = tile_boroughs(read_input_table(spark, tables_dir, "boroughs"))
    joined_df = borough_layer.join(
        read_deduplicated_listings(spark, tables_dir, *COORDINATE_COLUMNS), "left"
    )
    return joined_df.select("id", "borough_id", "borough", "latitude", "longitude")


def assign_fare_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join each listing to the fare zones that contain it, dropping unmatched listings."""
    zone_layer = tile_fare_zones(read_input_table(spark, tables_dir, "fare_zones"))
    joined_df = zone_layer.join(
        read_deduplicated_listings(
            spark, tables_dir, *COORDINATE_COLUMNS, "description"
        )
    )
    return joined_df.select("id", "zone_id", "zone", "description")


def distance_and_bearing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each listing's distance and compass bearing from the city centre."""
    return with_distance_and_bearing(
        read_deduplicated_listings(spark, tables_dir, *COORDINATE_COLUMNS)
    ).drop("latitude", "longitude")


def hex_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cover the boroughs with hexagonal cells, and return each cell's centre and boundary."""

    def round_point(point_col):
        return point(
            F.round(point_col["x"], _COORDINATE_DECIMALS),
            F.round(point_col["y"], _COORDINATE_DECIMALS),
        )

    center = GRID.center(col("q"), col("r"))
    return _build_city_cells(spark, tables_dir).select(
        *CELL,
        round_point(center)["x"].alias("longitude"),
        round_point(center)["y"].alias("latitude"),
        transform(GRID.boundary(center), round_point).alias("boundary"),
    )


def cell_noise_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the city's cells to all intersecting noise contours, keeping unmatched cells."""
    intersections_df = find_noise_intersections(
        read_input_table(spark, tables_dir, "noise_contours")
    ).distinct()
    cells_df = checkpoint_dataframe(_build_city_cells(spark, tables_dir))
    # Avoid a left join from the cells: Spark could not split the skewed partition when one cell intersects many contours.
    matched_df = checkpoint_dataframe(
        Lookup.of(cells_df, CELL).join(intersections_df, CELL, "left_semi")
    )
    unmatched_df = cells_df.join(
        matched_df.select(*CELL).distinct(), list(CELL), "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def borough_layer_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each borough to the noise contours, fare zones and other boroughs that it intersects or touches."""
    boroughs_df, fare_zones_df, contours_df = load_map_layers(spark, tables_dir)
    layers = {
        "noise": reproject_layer_to_wgs84(
            contours_df.select("contour_id", "noise_class", "polygons")
        ),
        "zone": fare_zones_df.select("zone_id", "name", "polygons"),
        "borough": boroughs_df.select("borough_id", "name", "polygons"),
    }
    all_shapes_df = reduce(
        DataFrame.union,
        (
            layer_df.select(lit(layer_name), "*")
            for layer_name, layer_df in layers.items()
        ),
    )
    borough_shapes_df = layers["borough"].withColumnRenamed("name", "borough")
    pairs_df = find_intersecting_pairs(
        borough_shapes_df, all_shapes_df.toDF("layer", "shape_id", "label", "polygons")
    )
    pairs_df = checkpoint_dataframe(
        pairs_df.filter("layer != 'borough' OR shape_id != borough_id")
    )
    all_keys_df = borough_shapes_df.select(
        "borough_id", "borough", explode(lit(list(layers))).alias("layer")
    )
    return pairs_df.unionByName(
        all_keys_df.subtract(pairs_df.select(all_keys_df.columns).distinct()),
        allowMissingColumns=True,
    )


def build_hex_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the cell table: each cell with its loudest noise class and lowest fare zone."""
    return write_table(
        label_cells(*load_map_layers(spark, tables_dir)), make_temp_path(spark, "cells")
    )


def cell_map_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each cell's noise class and fare zone to colour scale values for the two city maps."""
    noise_level = map_values(col("noise_class"), NOISE_LEVELS)
    zone_level = map_values(col("zone_hex"), ZONE_LEVELS)
    stacked_layers = stack(
        lit(2),
        lit("noise"),
        noise_level,
        noise_level.isNotNull(),
        lit("zone"),
        zone_level,
        col("zone_hex").isNotNull(),
    )
    levels_df = label_cells(*load_map_layers(spark, tables_dir)).select(
        *CELL, stacked_layers.alias("layer", "level", "drawn")
    )
    return levels_df.filter("drawn").select("layer", *CELL, "level")


def location_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the listings that the spatial joins would drop or duplicate."""
    locations_df = (
        read_deduplicated_listings(spark, tables_dir, *COORDINATE_COLUMNS)
        .groupBy("latitude", "longitude")
        .count()
    )
    for output_col, layer in (
        (
            "borough_matches",
            tile_boroughs(read_input_table(spark, tables_dir, "boroughs")),
        ),
        (
            "zone_matches",
            tile_fare_zones(read_input_table(spark, tables_dir, "fare_zones")),
        ),
    ):
        match_count = count(layer.attributes[0]).cast("int").alias(output_col)
        locations_df = (
            layer.join(locations_df, "left")
            .groupBy(*locations_df.columns)
            .agg(match_count)
        )
    cell_lookup = Lookup.of(
        _build_city_cells(spark, tables_dir).withColumn("in_grid", lit(True)), CELL
    )
    has_point = col("latitude").isNotNull() & col("longitude").isNotNull()
    return (
        cell_lookup.join(GRID.locate(locations_df), CELL, "left")
        .fillna({"in_grid": False})
        .groupBy(
            has_point.alias("has_point"), "borough_matches", "zone_matches", "in_grid"
        )
        .agg(F.sum("count").alias("listings"))
    )


def cell_rent_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the listing count and median rent for each hexagonal cell in the city."""
    listing_cells_df = GRID.locate(
        read_deduplicated_listings(spark, tables_dir, *COORDINATE_COLUMNS, rent())
    )
    city_listings_df = Lookup.of(_build_city_cells(spark, tables_dir), CELL).join(
        listing_cells_df, CELL, "left_semi"
    )
    summary_df = quantiles.summarize(city_listings_df, CELL, "rent", quantiles.MEDIAN)
    return summary_df.selectExpr(*CELL, "rows AS listings", "median AS median_rent")
