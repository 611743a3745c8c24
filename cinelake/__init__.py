"""Film catalogue, audience and knowledge-graph analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
