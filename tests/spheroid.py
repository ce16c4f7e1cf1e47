"""Pure-Python reference for WGS84 geodesic distances, using a different algorithm from the library's."""

import math

A, F = 6_378_137.0, 1 / 298.257223563


def metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the geodesic distance in metres using Vincenty's inverse formula.

    The iteration converges for points less than about 19,900 km apart.
    """
    u1, u2 = (math.atan((1 - F) * math.tan(math.radians(lat))) for lat in (lat1, lat2))
    sin_u1 = math.sin(u1)
    cos_u1 = math.cos(u1)
    sin_u2 = math.sin(u2)
    cos_u2 = math.cos(u2)
    delta_lon = lam = math.radians(lon2 - lon1)
    for _ in range(500):
        sin_sigma = math.hypot(
            cos_u2 * math.sin(lam), cos_u1 * sin_u2 - sin_u1 * cos_u2 * math.cos(lam)
        )
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * math.cos(lam)
        if sin_sigma == 0:
            return 0.0
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cos_u1 * cos_u2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sm = (
            cos_sigma - 2 * sin_u1 * sin_u2 / cos_sq_alpha
            if cos_sq_alpha > 1e-15
            else 0.0
        )
        c = F / 16 * cos_sq_alpha * (4 + F * (4 - 3 * cos_sq_alpha))
        lam_series = sigma + c * sin_sigma * (
            cos_2sm + c * cos_sigma * (2 * cos_2sm**2 - 1)
        )
        prev_lam = lam
        lam = delta_lon + (1 - c) * F * sin_alpha * lam_series
        if abs(lam - prev_lam) < 1e-14:
            break
    u_sq = cos_sq_alpha * (1 / (1 - F) ** 2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    correction = cos_sigma * (2 * cos_2sm**2 - 1) - b / 6 * cos_2sm * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return A * (1 - F) * a * (sigma - b * sin_sigma * (cos_2sm + b / 4 * correction))


def between(point1: dict, point2: dict) -> float:
    return metres(
        point1["latitude"], point1["longitude"], point2["latitude"], point2["longitude"]
    )
