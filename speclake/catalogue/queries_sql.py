"""Independent DuckDB SQL reference implementations of this package's queries, used as test oracles."""

from speclake.schemas import ATTRIBUTE_COLUMNS, ATTRIBUTE_GROUPS

_IDENTIFIED_ROWS = "(SELECT * FROM standardized_devices WHERE mobile_brand IS NOT NULL AND mobile_model IS NOT NULL)"
_DEVICE_KEY = "mobile_brand, mobile_model"
_LOAD_PRICES = f"""(
SELECT {_DEVICE_KEY}, load_date, min(price_rupees) FILTER (price_rupees > 0) AS price_rupees, true AS listed
FROM {_IDENTIFIED_ROWS} GROUP BY {_DEVICE_KEY}, load_date)"""

PRICE_OUTLIERS = f"""
SELECT row_id, load_date, {_DEVICE_KEY}, price_rupees, median_price,
       CASE WHEN price_rupees > 3 * median_price THEN 'high'
            WHEN 3 * CAST(price_rupees AS DOUBLE) < median_price THEN 'low' END AS direction
FROM {_IDENTIFIED_ROWS} JOIN (
    SELECT {_DEVICE_KEY}, median(price_rupees) AS median_price FROM {_IDENTIFIED_ROWS} GROUP BY ALL HAVING count(price_rupees) >= 5
) USING ({_DEVICE_KEY})
WHERE direction IS NOT NULL
"""

UPSERT_CURRENT_CATALOGUE = f"""
SELECT {_DEVICE_KEY}, mobile_code, {", ".join(ATTRIBUTE_COLUMNS)},
       min(load_date) OVER device AS first_load, load_date AS last_load,
       count(DISTINCT load_date) OVER device AS loads_seen,
       load_date = (SELECT max(load_date) FROM standardized_devices) AS is_active
FROM {_IDENTIFIED_ROWS} WINDOW device AS (PARTITION BY {_DEVICE_KEY})
QUALIFY row_number() OVER (PARTITION BY {_DEVICE_KEY} ORDER BY load_date DESC, row_id) = 1
"""

STABLE_DEVICE_IDS = f"""
SELECT row_id, load_date, mobile_code, device_id
FROM standardized_devices LEFT JOIN (
    SELECT {_DEVICE_KEY}, row_number() OVER (ORDER BY min((load_date, row_id))) AS device_id FROM {_IDENTIFIED_ROWS} GROUP BY {_DEVICE_KEY}
) USING ({_DEVICE_KEY})
"""

_LATEST_NON_NULL_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY load_date DESC, row_id) FILTER ({' OR '.join(f'{n} IS NOT NULL' for n in group)}) AS {name}"
    for group in ATTRIBUTE_GROUPS.values()
    for name in group
)

ASSEMBLE_DEVICE_RECORD = f"""
SELECT {_DEVICE_KEY}, {_LATEST_NON_NULL_ATTRIBUTES}
FROM (
    SELECT * REPLACE (
        if(isnan(rating), NULL, rating) AS rating, if(isnan(processor_hz), NULL, processor_hz) AS processor_hz)
    FROM {_IDENTIFIED_ROWS}
)
GROUP BY {_DEVICE_KEY}
"""

LOAD_CHANGES = f"""
WITH loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous FROM standardized_devices GROUP BY load_date
), carried AS (
    SELECT p.* REPLACE (l.load_date AS load_date) FROM {_LOAD_PRICES} p JOIN loads l ON l.previous = p.load_date
)
SELECT load_date, {_DEVICE_KEY},
       CASE WHEN o.listed IS NULL THEN 'added' WHEN n.listed IS NULL THEN 'removed'
            WHEN o.price_rupees IS DISTINCT FROM n.price_rupees THEN 'repriced' END AS change_kind,
       o.price_rupees AS old_price, n.price_rupees AS new_price
FROM carried o FULL JOIN {_LOAD_PRICES} n USING (load_date, {_DEVICE_KEY})
WHERE change_kind IS NOT NULL AND load_date > (SELECT min(load_date) FROM loads)
"""

PRICE_HISTORY_VERSIONS = f"""
SELECT {_DEVICE_KEY}, CAST(row_number() OVER history AS INTEGER) AS version_no, price_rupees, load_date AS valid_from,
       lead(load_date) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM {_LOAD_PRICES} WHERE price_rupees IS NOT NULL
    QUALIFY price_rupees IS DISTINCT FROM lag(price_rupees) OVER (PARTITION BY {_DEVICE_KEY} ORDER BY load_date)
)
WINDOW history AS (PARTITION BY {_DEVICE_KEY} ORDER BY load_date)
"""

CATALOGUE_MONTH_END = f"""
SELECT month_end, {_DEVICE_KEY}, max(load_date) AS price_date, arg_max(price_rupees, load_date) AS price_rupees,
       CAST(month_end - max(load_date) AS INTEGER) AS age_days
FROM (SELECT DISTINCT last_day(load_date) AS month_end FROM standardized_devices)
JOIN {_LOAD_PRICES} p ON load_date <= month_end WHERE p.price_rupees IS NOT NULL GROUP BY month_end, {_DEVICE_KEY}
"""

MARKET_SUMMARY_CUBE = """
SELECT load_date, CAST(grouping(mobile_brand, mobile_os, mobile_freq) AS INTEGER) AS rolled_up,
       mobile_brand, mobile_os, mobile_freq, count(*) AS listings,
       count(DISTINCT [mobile_brand, mobile_model]) FILTER (mobile_brand NOT NULL AND mobile_model NOT NULL) AS devices,
       avg(price_rupees) FILTER (price_rupees > 0) AS mean_price,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM standardized_devices GROUP BY load_date, CUBE (mobile_brand, mobile_os, mobile_freq)
"""

FEATURE_ADOPTION = f"""
WITH shares AS (
    SELECT CAST(date_trunc('month', load_date) AS DATE) AS month_start, mobile_brand, feature,
           count(DISTINCT mobile_model) FILTER (shown IS NOT NULL) AS known_devices,
           count(DISTINCT mobile_model) FILTER (shown) AS feature_devices,
           feature_devices / nullif(known_devices, 0) AS adoption
    FROM (
        SELECT *, unnest(['5g', 'nfc', 'fast_charge']) AS feature,
                  unnest([mobile_freq = '5G', mobile_nfc, battery_fast_charge = 't']) AS shown
        FROM {_IDENTIFIED_ROWS}
    )
    GROUP BY month_start, mobile_brand, feature
)
SELECT s.*, p.adoption AS previous_adoption FROM shares s LEFT JOIN shares p
ON p.mobile_brand = s.mobile_brand AND p.feature = s.feature AND p.month_start + INTERVAL 1 MONTH = s.month_start
"""

_QUALIFY_CHEAPEST = f"QUALIFY row_number() OVER (PARTITION BY load_date, {_DEVICE_KEY} ORDER BY price_rupees, row_id) = 1"

TOP_RATED_DEVICES = f"""
SELECT load_date,
       CASE WHEN price_rupees < 10000 THEN 'entry' WHEN price_rupees < 30000 THEN 'middle'
            ELSE 'premium' END AS price_band,
       CAST(row_number() OVER (PARTITION BY load_date, price_band ORDER BY rating DESC, price_rupees, row_id)
            AS INTEGER) AS place,
       {_DEVICE_KEY}, price_rupees, rating
FROM (SELECT * FROM {_IDENTIFIED_ROWS} WHERE price_rupees > 0 AND rating BETWEEN 1 AND 5 {_QUALIFY_CHEAPEST}) QUALIFY place <= 10
"""

COMPARABLE_DEVICES = f"""
WITH offers AS (
    SELECT * FROM {_IDENTIFIED_ROWS}
    WHERE load_date = (SELECT max(load_date) FROM standardized_devices) AND price_rupees > 0
      AND storage_ram IS NOT NULL AND storage_hdd IS NOT NULL AND mobile_freq IS NOT NULL
    {_QUALIFY_CHEAPEST}
)
SELECT a.mobile_brand, a.mobile_model,
       CAST(row_number() OVER (PARTITION BY a.row_id ORDER BY abs(b.price_rupees - a.price_rupees), b.row_id)
            AS INTEGER) AS place,
       b.mobile_brand AS rival_brand, b.mobile_model AS rival_model, b.price_rupees - a.price_rupees AS price_gap
FROM offers a JOIN offers b USING (storage_ram, storage_hdd, mobile_freq)
WHERE a.mobile_brand <> b.mobile_brand QUALIFY place <= 3
"""
