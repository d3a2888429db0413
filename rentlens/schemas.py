"""The declared layouts of listings and shapes, and the columns that the models read."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


POINT_TYPE = _build_struct(x=DoubleType(), y=DoubleType())
RINGS_TYPE = ArrayType(ArrayType(POINT_TYPE))
POLYGONS_TYPE = ArrayType(RINGS_TYPE)

# The scraped fields that jobs use. A scrape holds some thirty more, which readers skip.
LISTING_SCHEMA = _build_struct(
    id=LongType(),
    price=StringType(),
    secondary_price=StringType(),
    bathrooms=DoubleType(),
    bedrooms=DoubleType(),
    outcode=StringType(),
    incode=StringType(),
    display_address=StringType(),
    property_type=StringType(),
    furnish_type=StringType(),
    title=StringType(),
    features=ArrayType(StringType()),
    description=StringType(),
    council_tax_band=StringType(),
    council_tax_exempt=BooleanType(),
    council_tax_included=BooleanType(),
    let_type=StringType(),
    type=StringType(),
    deposit=DoubleType(),
    added_on=StringType(),
    listing_update_date=StringType(),
    listing_update_reason=StringType(),
    first_visible_date=StringType(),
    let_available_date=StringType(),
    size_sq_feet_max=DoubleType(),
    size_sq_feet_min=DoubleType(),
    coordinates=_build_struct(latitude=DoubleType(), longitude=DoubleType()),
    nearest_stations=ArrayType(
        _build_struct(
            name=StringType(), distance=DoubleType(), types=ArrayType(StringType())
        )
    ),
)
NESTED_FIELDS = ("coordinates", "nearest_stations")

# A sighting is a listing as one scrape file shows it. File names sort in scrape order.
SCRAPE_ORDER_COLUMNS = ("batch_file", "batch_pos")
SIGHTING_SCHEMA = StructType(
    [*_build_struct(batch_file=StringType(), batch_pos=IntegerType()), *LISTING_SCHEMA]
)

STATION_SLOTS = (1, 2, 3)

TARGET_COLUMN = "price"
DISTANCE_FEATURES = (
    "distance_to_center",
    "distance_to_station1",
    "distance_to_station2",
    "distance_to_station3",
)
STATION_FLAGS = ("tfl1", "tfl2", "tfl3", "rail1", "rail2", "rail3")

# The inputs of the rent models.
NUMERIC_FEATURES = (
    "latitude",
    "longitude",
    "distance_to_center",
    "angle_from_center",
    "distance_to_station1",
    "distance_to_station2",
    "distance_to_station3",
)
CATEGORICAL_FEATURES = (
    "bedrooms",
    "bathrooms",
    "zone",
    "borough",
    "property_type",
    "furnish_type",
    "noise_class",
    "let_type",
    "deposit",
    *STATION_FLAGS,
)

# The labels that stand in for missing categories. Existing tables hold the second with this spelling.
MISSING_CATEGORY_LABELS = {"let_type": "not_specified", "furnish_type": "uknown"}


def require_columns(rows: DataFrame, names: Iterable[str], what: str) -> None:
    """Fail before any work starts, naming all the columns that `rows` lacks."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{what} lack required fields: {', '.join(missing)}")
