"""All ready-made jobs by name, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
