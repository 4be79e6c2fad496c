"""Spark session setup for the CLI. The jobs themselves accept any session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Defaults tuned for these jobs. spark-defaults.conf and spark-submit options take precedence.
RECOMMENDED_SETTINGS = {
    "spark.app.name": "tillroll",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Builds run many similar plans and streams repeat the same ones, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override the cluster config, which overrides the recommended settings."""
    overrides = list((settings or {}).items())
    # The cluster config is only available once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
