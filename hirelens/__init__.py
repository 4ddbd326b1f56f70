"""Recruiting analytics on Apache Spark: funnels, time in stage, data quality and supporting jobs."""

from hirelens.sources.store import Store
from hirelens.stages import STAGES, StageModel, Step

__all__ = ["STAGES", "StageModel", "Step", "Store"]
