"""Shared derived inputs of the jobs, built lazily from a folder of input tables.

Every job reads the raw tables and derives what it needs with Spark: classified feed
lines, positions, usable lines, stay points, the cleaned code list, usable profiles and
the tourists. Nothing here is evaluated until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staytrace.operators import stays as stays_op
from staytrace.operators import tourists as tourists_op
from staytrace.sources import admin as admin_src
from staytrace.sources import feeds
from staytrace.sources import profiles as profiles_src
from staytrace.sources.tables import read_table


class Inputs:
    """Lazily derived tables over the input folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @cached_property
    def classified(self) -> DataFrame:
        return feeds.classify_feed_lines(self.feed_lines)

    @cached_property
    def positions(self) -> DataFrame:
        return feeds.positions_from(self.classified)

    @cached_property
    def usable(self) -> DataFrame:
        return feeds.usable_from(self.classified)

    @cached_property
    def rejects(self) -> DataFrame:
        return feeds.rejects_from(self.classified)

    @cached_property
    def stays(self) -> DataFrame:
        return stays_op.stay_points(self.usable)

    @cached_property
    def admin_raw(self) -> DataFrame:
        return self.table("admin_codes")

    @cached_property
    def admin_full(self) -> DataFrame:
        """Cleaned code list with the winning line number (for city attributes).

        A small dimension, cached so its size check and broadcasts reuse one copy.
        """
        return admin_src.admin_with_line_no(self.admin_raw).cache()

    @cached_property
    def admin(self) -> DataFrame:
        return self.admin_full.select(*admin_src.ADMIN_COLUMNS)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def profiles_usable(self) -> DataFrame:
        return profiles_src.usable_profiles(self.profiles)

    @cached_property
    def stays_with_home(self) -> DataFrame:
        return tourists_op.stays_with_home(self.stays, self.profiles_usable)

    @cached_property
    def city_tourists(self) -> DataFrame:
        return tourists_op.tourists_from_joined(self.stays_with_home, self.admin, "city")

    @cached_property
    def province_tourists(self) -> DataFrame:
        return tourists_op.tourists_from_joined(self.stays_with_home, self.admin, "province")

    @cached_property
    def day_ids(self) -> DataFrame:
        """Distinct delivered day keys."""
        return self.feed_lines.select("day_id").distinct()
