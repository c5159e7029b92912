"""Star-schema warehouse and order analytics for an online shop, built on Spark.

The package turns seven raw extracts of a shop's order system (orders, order
lines, buyer accounts, payments, feedback forms, sellers and products) into a
star-schema warehouse with generated calendar and clock dimensions, repeatable
surrogate keys and data-quality audits, and answers business questions over it.

Layout:

* ``sources``   – declared schemas, extract readers, the versioned warehouse store
* ``functions`` – Column expressions (timestamp parsing, date and time keys, labels)
* ``operators`` – reusable DataFrame operators (surrogate keys, audits, top-k)
* ``plans``     – the warehouse build, load/append jobs and every query
* ``streaming`` – Structured Streaming versions of the fact and running reports
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
