"""Build, validate, maintain and analyse a marketplace star schema on Spark."""

from starforge.plans.star import Star, build_star, open_star
from starforge.settings import Settings
from starforge.sinks.store import TableStore

__all__ = ["Settings", "Star", "TableStore", "build_star", "open_star"]
