"""Points and lines on the WGS84 spheroid.

A point is a struct of ``lon`` and ``lat`` in degrees, and a line is an array of points. A position is
a point in Earth-centred, Earth-fixed (ECEF) coordinates: ``x``, ``y`` and ``z`` in metres. ECEF needs no
special handling at the antimeridian or the poles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Semi-axes of the WGS84 spheroid, in metres.
EQUATORIAL_RADIUS = 6_378_137.0
POLAR_RADIUS = 6_356_752.314245

# Match plain decimals with magnitude up to 180 (lon) and 90 (lat). Atomic groups and possessive quantifiers
# prevent backtracking, so a line of any length is validated in constant stack space.
_LON_PATTERN = (
    r"[+-]?(?=\.?[0-9])0*+(?>180(?:\.0*)?|(?:1[0-7][0-9]|[0-9]{0,2})(?:\.[0-9]*)?)"
)
_LAT_PATTERN = r"[+-]?(?=\.?[0-9])0*+(?>90(?:\.0*)?|(?:[1-8][0-9]|[0-9]?)(?:\.[0-9]*)?)"
_LON_LAT_PATTERN = rf"{_LON_PATTERN}\s++{_LAT_PATTERN}"
_WKT_POINT_PATTERN = rf"POINT\s*+\(\s*+{_LON_LAT_PATTERN}\s*+\)"
_WKT_LINESTRING_PATTERN = (
    rf"LINESTRING\s*+\(\s*+{_LON_LAT_PATTERN}(?:\s*+,\s*+{_LON_LAT_PATTERN})++\s*+\)"
)
_WKT_PATTERN = rf"(?i)\A\s*+(?:{_WKT_POINT_PATTERN}|{_WKT_LINESTRING_PATTERN})\s*+\z"


def point(lon: Column, lat: Column) -> Column:
    """Build a point struct from longitude and latitude."""
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def is_valid_point(geom: Column) -> Column:
    """Check that both coordinates are present and in range. Zero is valid; null and NaN are not."""
    return F.coalesce(
        geom["lon"].between(-180, 180) & geom["lat"].between(-90, 90), F.lit(False)
    )


def is_wkt(wkt: Column) -> Column:
    """Check for a WKT ``POINT``, or a ``LINESTRING`` of two or more points, with plain decimal coordinates."""
    return wkt.isNotNull() & wkt.rlike(_WKT_PATTERN)


def _parse_point(text: Column) -> Column:
    lon, lat = (
        F.regexp_extract(text, r"([-+.0-9]++)\s++([-+.0-9]++)", group)
        for group in (1, 2)
    )
    return point(lon.try_cast("double"), lat.try_cast("double"))


def parse_wkt(wkt: Column) -> Column:
    """Parse a WKT ``POINT`` or ``LINESTRING`` into an array of points, returning null for other input."""
    return F.when(is_wkt(wkt), F.transform(F.split(wkt, ","), _parse_point))


def line_ends(wkt: Column) -> Column:
    """Parse only the two endpoints of a WKT ``LINESTRING``, returning null for other input."""
    endpoints = [_parse_point(F.substring_index(wkt, ",", index)) for index in (1, -1)]
    return F.when(wkt.contains(",") & is_wkt(wkt), F.array(*endpoints))


def _coordinates(geom: Column) -> Column:
    return F.array(geom["lon"], geom["lat"])


def _to_geojson(geometry_type: str, coordinates: Column) -> Column:
    return F.to_json(
        F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )


def point_to_geojson(geom: Column) -> Column:
    """Serialise a point to a GeoJSON string, preserving nulls."""
    return F.when(geom.isNotNull(), _to_geojson("Point", _coordinates(geom)))


def line_to_geojson(points: Column) -> Column:
    """Serialise a line to a GeoJSON string, preserving nulls."""
    return F.when(
        points.isNotNull(), _to_geojson("LineString", F.transform(points, _coordinates))
    )


def planar_length(delta_lon: Column, delta_lat: Column) -> Column:
    """Return the Euclidean length, in degrees, of a vector on the lon/lat plane."""
    return F.sqrt(delta_lon * delta_lon + delta_lat * delta_lat)


def planar_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance in degrees between two points, without wrapping at the antimeridian."""
    return planar_length(a["lon"] - b["lon"], a["lat"] - b["lat"])


def z_order(geom: Column) -> Column:
    """Return the Z-order (Morton) code of a valid point, so that nearby points tend to sort together."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts zero bits between them, so the two coordinates can be interleaved.
        return F.conv(F.bin(F.floor((degrees + 180) * 2**16)), 4, 10).cast("long")

    return spread_bits(geom["lon"]) * 2 + spread_bits(geom["lat"])


def to_ecef(geom: Column) -> Column:
    """Convert a point to an ECEF position, returning null if the point is invalid."""
    # Normalise longitude so that +180 and -180, or any two longitudes at a pole, give identical positions.
    lon = (
        F.when(F.abs(geom["lat"]) == 90, 0.0)
        .when(geom["lon"] == 180, -180.0)
        .otherwise(geom["lon"])
    )
    lon, lat = F.radians(lon), F.radians(geom["lat"])
    reduced_lat = F.atan(F.tan(lat) * (POLAR_RADIUS / EQUATORIAL_RADIUS))
    axis_distance = F.cos(reduced_lat) * EQUATORIAL_RADIUS
    x = axis_distance * F.cos(lon)
    y = axis_distance * F.sin(lon)
    z = F.sin(reduced_lat) * POLAR_RADIUS
    return F.when(
        is_valid_point(geom), F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
    )


def squared_chord_length(a: Column, b: Column) -> Column:
    """Return the squared chord length between two ECEF positions. The chord is a lower bound on surface distance."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return dx * dx + dy * dy + dz * dz


def surface_distance(a: Column, b: Column) -> Column:
    """Approximate the geodesic distance in metres between two ECEF positions; null if either is null.

    The chord length is multiplied by the arc-to-chord ratio of the two positions after scaling the spheroid
    to a unit sphere. The result is accurate to a millimetre at town scale, and to 0.2% at any distance.
    """
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    unit_chord = F.sqrt(
        (dx * dx + dy * dy) / EQUATORIAL_RADIUS**2 + dz * dz / POLAR_RADIUS**2
    )
    half_chord = F.least(unit_chord / 2, F.lit(1.0))
    arc_to_chord_ratio = F.coalesce(
        F.try_divide(F.asin(half_chord), half_chord), F.lit(1.0)
    )
    return F.sqrt(squared_chord_length(a, b)) * arc_to_chord_ratio
