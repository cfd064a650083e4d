"""Product metrics, daily loads, reports and outlier alerts for a feed-and-messenger app."""

from tidegauge.session import build_session
from tidegauge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
