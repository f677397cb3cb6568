"""Geospatial distance expressions."""

# The Earth's radius in miles, and the length of a mile in each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1, "km": 1.60934}


def great_circle_distance(
    lat_1: str, lon_1: str, lat_2: str, lon_2: str, unit: str = "mi"
) -> str:
    """Compute the haversine distance between two points given in degrees; null unless all coordinates are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")

    def haversine(start: str, end: str) -> str:
        return f"pow(sin((radians({end}) - radians({start})) / 2), 2)"

    h = f"{haversine(lat_1, lat_2)} + cos(radians({lat_1})) * cos(radians({lat_2})) * {haversine(lon_1, lon_2)}"
    central_angle = f"2 * asin(sqrt(least(greatest({h}, 0), 1)))"
    return f"CASE WHEN {h} < 2 THEN {central_angle} * {EARTH_RADIUS_MILES} * {UNITS_PER_MILE[unit]}D END"
