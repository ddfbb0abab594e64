"""Tallyhouse: a retail data warehouse and its standard analyses, built on Apache Spark."""

from tallyhouse.config import AnalysisConfig, BusinessSettings
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session

__all__ = ["AnalysisConfig", "BusinessSettings", "Warehouse", "build_session"]
