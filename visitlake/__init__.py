"""Clean, model, publish and analyse medical appointment feeds on Spark."""

from visitlake.schema import Star

__all__ = ["Star"]
__version__ = "0.1.0"
