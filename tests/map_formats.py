"""GeoJSON, KML and shapefile writers for round-trip tests of the readers."""

import json
import struct
from itertools import accumulate


def build_geojson(shapes: dict[str, list]) -> bytes:
    def build_feature(name: str, shape: list) -> dict:
        coords = [
            [[[vertex["x"], vertex["y"]] for vertex in ring] for ring in polygon]
            for polygon in shape
        ]
        geometry = {"type": "MultiPolygon", "coordinates": coords}
        return {"type": "Feature", "properties": {"name": name}, "geometry": geometry}

    return json.dumps(
        {
            "type": "FeatureCollection",
            "features": [build_feature(*item) for item in shapes.items()],
        }
    ).encode()


def build_kml(shapes: dict[str, list]) -> bytes:
    def build_boundary(side: str, ring: list[dict]) -> str:
        coords = "\n\t".join(f"{vertex['x']!r},{vertex['y']!r},0" for vertex in ring)
        return f"<{side}BoundaryIs><LinearRing><coordinates> {coords} </coordinates></LinearRing></{side}BoundaryIs>"

    def build_polygon(rings: list) -> str:
        holes = "".join(build_boundary("inner", hole) for hole in rings[1:])
        return f"<Polygon>{holes}{build_boundary('outer', rings[0])}</Polygon>"

    placemarks = "".join(
        f"<Placemark><name>{name}</name><MultiGeometry>{''.join(map(build_polygon, shape))}</MultiGeometry></Placemark>"
        for name, shape in shapes.items()
    )
    return f'<kml xmlns="http://www.opengis.net/kml/2.2"><Document>{placemarks}</Document></kml>'.encode()


def build_shapefile(records: list[tuple[str, list | None]]) -> dict[str, bytes]:
    """Encode (noise class, rings) records as .shp, .shx and .dbf contents, keyed by file extension."""

    def encode_geometry(rings: list | None) -> bytes:
        if rings is None:
            return struct.pack("<i", 0)
        coords = [
            coord
            for ring in rings
            for vertex in ring
            for coord in (vertex["x"], vertex["y"])
        ]
        ring_offsets = list(accumulate(map(len, rings[:-1]), initial=0))
        return struct.pack(
            f"<i32xii{len(ring_offsets)}i{len(coords)}d",
            5,
            len(rings),
            len(coords) // 2,
            *ring_offsets,
            *coords,
        )

    def with_header(body: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, (100 + len(body)) // 2)
            + struct.pack("<ii64x", 1000, 5)
            + body
        )

    shp_body = shx_body = b""
    for record_number, (_, rings) in enumerate(records, 1):
        length_in_words = len(encode_geometry(rings)) // 2
        shx_body += struct.pack(">ii", (100 + len(shp_body)) // 2, length_in_words)
        shp_body += struct.pack(
            ">ii", record_number, length_in_words
        ) + encode_geometry(rings)
    fields = struct.pack("<11sc4xB15x", b"Year", b"N", 4) + struct.pack(
        "<11sc4xB15x", b"NoiseClass", b"C", 12
    )
    rows = b"".join(b" 2024" + label.encode().ljust(12) for label, _ in records)
    dbf_table = (
        struct.pack("<B3xIHH20x", 3, len(records), 33 + len(fields), 17)
        + fields
        + b"\r"
        + rows
        + b"\x1a"
    )
    return {
        "shp": with_header(shp_body),
        "shx": with_header(shx_body),
        "dbf": dbf_table,
    }
