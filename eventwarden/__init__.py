"""Data-quality, consent and funnel jobs for mobile app event exports, on Apache Spark."""

__version__ = "0.1.0"
