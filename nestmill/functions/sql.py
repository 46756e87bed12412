"""Spark SQL interface to the JSON functions.

After calling ``register_functions(spark)``, the session can run queries such as::

    SELECT doc_text(doc_member(person.value, 'email'))
    FROM (SELECT doc_parse(text_json) AS doc FROM people_lines), LATERAL doc_elements(doc) person
    WHERE doc_contains(person.value, doc_parse('{"position": {"skills": ["welding"]}}'))

All functions except ``doc_contains`` are defined in ``json_functions.sql``, which also runs without
Python. Keys, paths and patterns may vary by row. Spark does not accept calls to these functions as
arguments to a table-valued function, so compute such arguments in a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

from pyspark.sql import SparkSession

from nestmill.functions.recursive import make_contains_udf
from nestmill.session import configure

_CONTAINS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION doc_contains(doc VARIANT, pattern VARIANT) RETURNS BOOLEAN
RETURN json_text_contains(to_json(doc), to_json(pattern))
"""


def register_functions(spark: SparkSession) -> None:
    """Register the ``doc_*`` functions for the lifetime of the session."""
    if configure(spark).catalog.functionExists("doc_contains"):
        return
    run_script(spark, (files(__package__) / "json_functions.sql").read_text())
    spark.udf.register("json_text_contains", make_contains_udf())
    spark.sql(_CONTAINS_FUNCTION_SQL)


def run_script(spark: SparkSession, script: str, **variables: str) -> None:
    """Run a SQL script, substituting ``${name}`` variables as the Spark SQL shell does.

    Each statement must be terminated by a semicolon at the end of a line.
    """
    for statement in re.split(
        r";$", Template(script).safe_substitute(variables), flags=re.MULTILINE
    )[:-1]:
        spark.sql(statement)
