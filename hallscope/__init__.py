"""Load, audit and analyse the daily results of slot machines with Apache Spark."""

from hallscope.session import build_session
from hallscope.sources.tables import Tables

__all__ = ["Tables", "build_session"]
