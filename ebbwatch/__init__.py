"""Customer-retention analytics on Spark: churn detection, revenue at risk and alerting."""

from ebbwatch.analysis import Analysis, analyze
from ebbwatch.policy import STANDARD, ChurnPolicy

__all__ = ["STANDARD", "Analysis", "ChurnPolicy", "analyze"]
