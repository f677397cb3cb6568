WITH angles AS (
    SELECT move_id, symbol, if(isfinite(COLUMNS('^lat|^lon')), radians(COLUMNS('^lat|^lon')), NULL) FROM office_moves
),
haversines AS (
    SELECT *, sin((lat_2 - lat_1) / 2) ** 2 + cos(lat_1) * cos(lat_2) * sin((lon_2 - lon_1) / 2) ** 2 AS h FROM angles
)
SELECT move_id, symbol, 2 * 3961 * asin(sqrt(CASE WHEN h < 0 THEN 0 WHEN h > 1 THEN 1 ELSE h END)) AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM haversines
