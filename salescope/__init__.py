"""salescope: sales-operations analytics and house-price regression on Spark.

The package is a set of DataFrame-in, DataFrame-out functions plus the jobs that
wire them to a folder of CRM extracts:

* ``sources``    reading the CRM and housing extracts with declared schemas, CSV and report sinks
* ``functions``  column expressions shared by the reports (postal codes, revenue, dates)
* ``operators``  relational building blocks (latest version per key, skew-safe numbering,
                 effective-dated joins, exact and approximate statistics, model stacking)
* ``plans``      the reports and jobs themselves (lead top-up, activity KPIs, campaign funnel,
                 territory design, data quality, profiling and price modelling)
* ``streaming``  incremental versions of the activity counts and the deal-stage table
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
