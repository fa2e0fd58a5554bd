"""Queries that apply the change feed to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import refresh
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double

_BACKLOG_BATCHES = 3
_ID_COLUMNS = ("customer_id", "order_id")
