"""Jobs implemented as SQL scripts, which are packaged alongside this module and can also run without it."""

from __future__ import annotations

import uuid
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from nestmill.functions.sql import register_functions, run_script
from nestmill.operators.staging import quoted
from nestmill.sources.formats import read_feed_responses
from nestmill.sources.warehouse import Warehouse


def sql_script_tag_report(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run ``tag_report.sql`` to summarize the distinct documents of each feed by tag."""
    catalog = (warehouse or Warehouse.scratch(spark, "tags")).catalog
    view_name = f"documents_{uuid.uuid4().hex}"
    register_functions(spark)
    read_feed_responses(spark, folder).createTempView(view_name)
    try:
        script = (files(__package__) / "tag_report.sql").read_text()
        run_script(
            spark, script, documents=view_name, namespace=quoted(catalog.namespace)
        )
    finally:
        spark.catalog.dropTempView(view_name)
    return catalog.read("tag_report")
