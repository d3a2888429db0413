"""Parse scraped display text into typed values. Unparseable input returns null rather than raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    from_json,
    greatest,
    lit,
    log2,
    nanvl,
    regexp_replace,
    regexp_substr,
    rint,
    size,
    substring_index,
    when,
)

from rentlens.functions.binding import evaluate_once

# IEEE 754 half precision: stored fraction bits, minimum normal exponent and largest finite value.
_HALF_FRACTION_BITS = 10
_HALF_MIN_EXPONENT = -14
_HALF_MAX = 65504.0

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_price(text: Column | str) -> Column:
    """Parse the digits before the first space as an integer: 2500 for `£2,500 pcm`, 57692 for `£576.92 pw`."""
    return regexp_replace(substring_index(text, " ", 1), "[^0-9]+", "").try_cast(
        "bigint"
    )


def parse_date(text: Column | str) -> Column:
    """Parse the leading date of an ISO 8601 string, ignoring the time and UTC offset."""
    return regexp_substr(text, lit("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")).try_cast(
        "date"
    )


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one complete JSON value.

    Plain `from_json` ignores trailing content and returns partial results for malformed input. To detect both,
    the text is wrapped in an envelope object that must parse intact. Fields of the wrong type become null.
    """
    wrapped = concat(lit('{"content":['), text, lit('],"closed":true}'))

    def unwrap(envelope: Column) -> Column:
        syntax_check = from_json(
            wrapped, "closed boolean, fault string", _STRICT_JSON_OPTIONS
        )
        well_formed = envelope["fault"].isNull() | syntax_check["fault"].isNull()
        return when(
            envelope["closed"] & (size(envelope["content"]) == 1) & well_formed,
            envelope["content"][0],
        )

    schema = f"content array<{data_type}>, closed boolean, fault string"
    return evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def is_nonzero(amount: Column | str) -> Column:
    """Check that an amount is neither null nor zero."""
    return coalesce(amount, lit(0)) != 0


def round_to_half_precision(value: Column) -> Column:
    """Round to the nearest 16-bit float (ties to even) and return it as a double."""
    exponent = greatest(floor(log2(F.abs(value))), lit(_HALF_MIN_EXPONENT))
    spacing = F.pow(2.0, exponent - _HALF_FRACTION_BITS)
    rounded = rint(value / spacing) * spacing
    return when(F.abs(rounded) > _HALF_MAX, value * float("inf")).otherwise(rounded)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))
