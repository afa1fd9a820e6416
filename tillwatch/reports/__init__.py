"""Predefined reports that read from a landing directory.

Every public function in these modules takes a SparkSession, the directory and optional settings, and
returns a DataFrame. ``sql/`` contains equivalent SQL queries under the same names.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.reports import audits, behaviour, feed_health, predictions, training
