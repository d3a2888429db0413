"""Round-trip tests for the map readers. All test files, including the corrupt ones, are synthetic."""

import pytest

from rentlens.operators.lookups import create_local_table
from rentlens.plans import geography
from tests import map_formats
from tests.support import make_box_ring, records, ring, collect_sorted_tuples

SHAPES = {
    "Côte Nord": [
        [
            make_box_ring(-0.1, 51.0, 0.30000000000000004, 52.0),
            make_box_ring(0.0, 51.25, 1e-5, 51.5),
        ],
        [make_box_ring(1, 1, 2, 2)],
    ],
    "South": [[ring((0, 0), (1, 0), (0, -1))]],
}
SHAPEFILE_RECORDS = [
    (">=75.0", SHAPES["Côte Nord"][0]),
    ("", [make_box_ring(5, 5, 6, 6)]),
    ("50.0-54.9", None),
] * 3 + [("x", None)]


def _files(spark, contents: dict[str, bytes]):
    return create_local_table(
        spark, contents.items(), "file_name string, file_bytes binary"
    )


def _write(folder, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def _build_layer_files() -> dict[str, bytes]:
    components = map_formats.build_shapefile(SHAPEFILE_RECORDS)
    layers = {
        "sheet 1/good": components,
        "empty": map_formats.build_shapefile([]),
        "no_table": {"shp": components["shp"], "shx": components["shx"]},
        "bad_count": {
            **components,
            "shp": components["shp"][:148]
            + b"\xff\xff\xff\x00"
            + components["shp"][152:],
        },
        **{
            f"cut_{ext}": {**components, ext: components[ext][:-5]}
            for ext in components
        },
    }
    return {
        f"{stem}.{ext}": content
        for stem, files in layers.items()
        for ext, content in files.items()
    }


def test_reads_all_placemarks_from_complete_kml_files(spark, tables, duck):
    files = duck.sql("SELECT * FROM map_files WHERE file_name LIKE '%.kml'").fetchall()
    expected = {
        name: content.count(b"</Placemark>")
        for name, content in files
        if content.rstrip().endswith(b"</kml>")
    }
    assert (
        dict(
            collect_sorted_tuples(
                geography.read_kml_layers(spark, tables).groupBy("file_name").count()
            )
        )
        == expected
    )


def test_all_shapefile_rings_are_closed(spark, tables):
    rings = [
        vertices
        for row in records(geography.read_shapefile_layers(spark, tables))
        for vertices in row["rings"] or []
    ]
    assert rings and all(
        len(vertices) >= 4 and vertices[0] == vertices[-1] for vertices in rings
    )
