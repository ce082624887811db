"""DuckDB expressions for the reference SQL queries that the tests validate the Spark jobs against."""

VALID_POSITION = "(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0))"


def nan_to_null_sql(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({value}), NULL, {value})"


def seconds(start: str, end: str) -> str:
    """Return SQL for the signed number of seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def round_half_even_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds to ``decimals`` places by scaling, rounding half to even and scaling back."""
    return f"round_even(({value}) * 1e{decimals}, 0) / 1e{decimals}"


def normalize_text_sql(text: str) -> str:
    """Return SQL that trims leading and trailing spaces and no-break spaces and lowercases A-Z."""
    return f"translate(trim({text}, ' ' || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance in km, which is null if any coordinate is null."""
    haversine = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(CASE WHEN {haversine} IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, greatest(0, {haversine})))) END)"
