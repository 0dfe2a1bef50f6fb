"""Scalar functions for text, prices, URLs, HTML and JSON.

Every helper takes and returns Spark SQL expression strings, so it works the same in
``selectExpr``, ``F.expr``, ``spark.sql`` and inside SQL lambdas::

    offers.selectExpr(f"{money.amount('price')} AS price")

The helpers use only built-in functions, so all evaluation happens in the JVM.
"""
