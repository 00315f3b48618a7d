"""Build, deliver and analyze debt collection call lists with Apache Spark."""

from duecall.rules import Rules
from duecall.session import build_session
from duecall.sources.tables import Tables

__all__ = ["Rules", "Tables", "build_session"]
