"""Build and analyse railway networks from stop events, on Apache Spark."""

from transitgraph.railway import Railway
from transitgraph.session import build_session

__all__ = ["Railway", "build_session"]
