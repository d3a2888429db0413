"""DuckDB SQL equivalents of the `market` queries."""

from rentlens.plans.cleaning_sql import CLEAN_LISTINGS
from rentlens.plans.enrichment_sql import CITY_TRANSIT, ENRICH_LISTINGS
from rentlens.plans.geography_sql import borough_lookup_sql
from rentlens.plans.sightings_sql import FIRST_SIGHTINGS, parse_price_sql


def boxplot_stats_sql(source: str, group_columns: str) -> str:
    """Build SQL that computes box plot statistics of the `value` column per group."""
    return f"""
    SELECT {group_columns}, count(*) AS n, avg(value) AS mean, max(value) AS maximum, q1, median, q3,
           least(min(value) FILTER (value >= q1 - reach), q1) AS whisker_low,
           greatest(max(value) FILTER (value <= q3 + reach), q3) AS whisker_high,
           count(*) FILTER (value < q1 - reach) AS outliers_low, count(*) FILTER (value > q3 + reach) AS outliers_high
    FROM {source} JOIN (
        SELECT {group_columns}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) AS reach
        FROM {source} GROUP BY {group_columns}
    ) USING ({group_columns})
    GROUP BY {group_columns}, q1, median, q3
    """


BOROUGH_RENT_SUMMARY = f"""
    WITH cleaned AS ({CLEAN_LISTINGS})
    SELECT borough_id, name AS borough, count(id) AS listings, count(price) AS priced,
           median(price::DOUBLE) AS median_rent, avg(price) AS mean_rent
    FROM boroughs
    LEFT JOIN (FROM cleaned JOIN {borough_lookup_sql("cleaned")} USING (latitude, longitude)) USING (borough_id)
    GROUP BY borough_id, name
"""

RENT_BY_ZONE_AND_NOISE = f"""
    SELECT zone, noise_class, bedrooms, count(*) AS listings, median(price::DOUBLE) AS median_rent,
           avg(price) AS mean_rent, avg(tfl1::INTEGER) AS tfl_share
    FROM (SELECT DISTINCT id, zone, noise_class, bedrooms, price, tfl1 FROM ({ENRICH_LISTINGS}))
    GROUP BY ALL
"""

GROUP_SHARES = """
    SELECT dimension, value, count(title) AS listings,
           listings / CASE dimension WHEN 'furnish_type' THEN (SELECT count(furnish_type) FROM past_listings)
                                     ELSE (SELECT count(*) FROM past_listings) END AS share
    FROM (UNPIVOT past_listings ON zone, borough, property_type, furnish_type INTO NAME dimension VALUE value)
    GROUP BY dimension, value
"""

DESCRIBE_NUMERIC = """
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS maximum
    FROM past_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        price, bedrooms, bathrooms, latitude, longitude, distance_to_center, angle_from_center,
        distance_to_station1, distance_to_station2, distance_to_station3))
    GROUP BY column_name
"""

DISTANCE_HISTOGRAMS = """
    WITH distances AS (
        SELECT column_name, x FROM (UNPIVOT past_listings ON COLUMNS('^distance_to_') INTO NAME column_name VALUE x)
    ), ranges AS (
        SELECT column_name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad, min(x) - pad AS lo, max(x) + pad AS hi
        FROM distances GROUP BY column_name
    ), counts AS (
        SELECT column_name, least(19, floor(20 * (x - lo) / (hi - lo)))::INTEGER AS bin, count(*) AS listings
        FROM distances JOIN ranges USING (column_name) GROUP BY ALL
    )
    SELECT column_name, bin, lo + bin * (hi - lo) / 20 AS bin_start, lo + (bin + 1) * (hi - lo) / 20 AS bin_end,
           coalesce(listings, 0) AS listings
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
"""

PRICE_BOXPLOTS = f"""
    WITH prices AS (
        SELECT 'all' AS scope, 'all' AS name, price AS value FROM past_listings
        UNION ALL SELECT 'borough', borough, price FROM past_listings
    )
    SELECT * EXCLUDE (mean, maximum) FROM ({boxplot_stats_sql("prices", "scope, name")})
"""

PRICE_DENSITY_CURVES = """
    WITH rents AS (SELECT zone, price AS rent FROM past_listings WHERE price < 10000), zones AS (
        SELECT zone, stddev_samp(rent) * pow(count(*), -1 / 5) AS h, min(rent) - 3 * h AS lo, max(rent) + 3 * h AS hi
        FROM rents GROUP BY zone HAVING count(DISTINCT rent) > 1
    ), points AS (
        SELECT zone, h, point_no, lo + (hi - lo) * point_no / 199 AS price
        FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM zones)
    )
    SELECT zone, point_no, price, avg(exp(-pow((price - rent) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN rents USING (zone) GROUP BY ALL
"""

PRICE_REDUCED_LISTINGS = rf"""
    SELECT id, added_on, first_visible_date, let_available_date, listing_update_reason, listing_update_date
    FROM ({CLEAN_LISTINGS})
    WHERE listing_update_reason = 'price_reduced' AND len(regexp_extract_all(added_on, '[^\t-\r\x85\pZ]+')) = 2
"""

LISTING_PRICE_CHANGES = f"""
    WITH steps AS (
        SELECT id, rent, lag(rent) OVER scrapes AS previous, row_number() OVER scrapes AS turn
        FROM (SELECT DISTINCT id, batch_file, batch_pos, {parse_price_sql("price")} AS rent FROM raw_listings)
        WHERE id IS NOT NULL AND rent IS NOT NULL
        WINDOW scrapes AS (PARTITION BY id ORDER BY batch_file, batch_pos)
    )
    SELECT id, count(*) AS sightings, arg_min(rent, turn) AS first_rent, arg_max(rent, turn) AS last_rent,
           min(rent) AS lowest_rent, count(*) FILTER (rent < previous) AS cuts,
           count(*) FILTER (rent > previous) AS rises
    FROM steps GROUP BY id HAVING count(DISTINCT rent) > 1
"""

STATION_DISTINCT_COUNTS = f"""
    SELECT slot, count(DISTINCT [nearest_stations[slot].name]) AS stations, count(*) / stations AS listings_per_station
    FROM (SELECT *, unnest([1, 2, 3]) AS slot FROM {FIRST_SIGHTINGS} WHERE station_name IS NOT NULL)
    GROUP BY slot
"""

STATION_CUMULATIVE_SHARE = f"""
    SELECT station_name, count(title) AS listings, (row_number() OVER busiest)::INTEGER AS place,
           sum(count(title)) OVER busiest / sum(count(*)) OVER () AS cumulative_share
    FROM {FIRST_SIGHTINGS} WHERE station_name IS NOT NULL GROUP BY station_name
    WINDOW busiest AS (ORDER BY count(title) DESC, station_name)
"""

BUSIEST_STATIONS_PER_BOROUGH = f"""
    WITH kept AS (FROM {FIRST_SIGHTINGS} WHERE station_name IS NOT NULL AND title IS NOT NULL)
    SELECT borough_id, borough,
           row_number() OVER (PARTITION BY borough_id ORDER BY count(*) DESC, station_name)::INTEGER AS place,
           station_name, count(*) AS listings
    FROM kept JOIN {borough_lookup_sql("kept")} USING (latitude, longitude)
    GROUP BY borough_id, borough, station_name QUALIFY place <= 5
"""

STATION_TYPES_SEEN = f"""
    SELECT station_type, CASE WHEN station_type IN {CITY_TRANSIT} THEN 'TFL' ELSE station_type END AS reduced_type,
           count(DISTINCT id) AS listings
    FROM (SELECT id, unnest(nearest_stations[1].types) AS station_type FROM {FIRST_SIGHTINGS})
    WHERE station_type IS NOT NULL GROUP BY station_type
"""
