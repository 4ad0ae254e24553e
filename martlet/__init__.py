"""Customer analytics for online marketplaces, on Apache Spark."""

from martlet.config import MartConfig
from martlet.sources.marketplace import Marketplace

__all__ = ["Marketplace", "MartConfig"]
