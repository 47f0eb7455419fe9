"""Shared DuckDB SQL building blocks for the oracle queries kept beside each job.

Each job module states its own result in DuckDB SQL over the raw input tables (views
named after them); these common table expressions are the shared steps: parsed lines,
stay points, the cleaned code list, usable profiles, tourists and sightings.
"""

from __future__ import annotations

from staytrace.operators.stays import STAY_POINTS_SQL_CTE
from staytrace.operators.tourists import CITY_TOURISTS_SQL, PROVINCE_TOURISTS_SQL
from staytrace.sources.admin import ADMIN_SQL_CTE
from staytrace.sources.feeds import CLASSIFIED_LINES_SQL_CTE
from staytrace.sources.profiles import USABLE_PROFILES_SQL_CTE

SIGHTINGS_SQL_CTE = r"""
feed_sightings AS (
    SELECT feed, day_id, mdn, grid_id, county_id, strptime(t, '%Y%m%d%H%M%S') AS seen_at
    FROM (SELECT feed, day_id, mdn, grid_id, county_id, unnest(string_split(start_time, ',')) AS t FROM usable_lines)
)
"""

CITY_ATTRIBUTES_SQL_CTE = r"""
city_attr AS (
    SELECT city_id, arg_max(prov_id, line_no) AS prov_id, arg_max(city_level, line_no) AS city_level,
           arg_max(economic_belt, line_no) AS economic_belt, arg_max(city_feature1, line_no) AS city_feature1
    FROM admin GROUP BY city_id
)
"""


def with_ctes(*ctes: str, body: str) -> str:
    """A WITH query over the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n" + body


def base_ctes(stays: bool = False, admin: bool = False, profiles: bool = False, city_tourists: bool = False,
              province_tourists: bool = False, sightings: bool = False, city_attr: bool = False) -> list[str]:
    """The shared CTEs a job's oracle needs, in dependency order."""
    out = [CLASSIFIED_LINES_SQL_CTE]
    if stays:
        out.append(STAY_POINTS_SQL_CTE)
    if sightings:
        out.append(SIGHTINGS_SQL_CTE)
    if admin or city_attr:
        out.append(ADMIN_SQL_CTE)
    if city_attr:
        out.append(CITY_ATTRIBUTES_SQL_CTE)
    if profiles:
        out.append(USABLE_PROFILES_SQL_CTE)
    if city_tourists:
        out.append(f"city_tourists AS ({CITY_TOURISTS_SQL})")
    if province_tourists:
        out.append(f"province_tourists AS ({PROVINCE_TOURISTS_SQL})")
    return out
