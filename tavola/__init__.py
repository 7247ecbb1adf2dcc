"""tavola: Spark jobs for a restaurant loyalty programme and a pizza delivery service.

The library turns raw order, dispatch, rating and loyalty feeds into cleaned tables
and reports: customer spend and points, courier performance, ingredient bills of
materials, revenue and ratings. Every job is a function from DataFrames (or a
table folder) to a DataFrame, built from Spark's own operators so that Catalyst
plans it and the work is spread over the cluster.

Modules:
    sources    - declared schemas, reading the raw feeds, atomic table writes
    functions  - column expressions: blank handling, list parsing, exact rounding
    operators  - reusable steps: ties, dense ids, heavy hitters, merges, validation
    plans      - the reports and cleaning jobs, grouped by business area
    streaming  - the same cleaning and counting rules as Structured Streaming jobs
    jobs       - every job by name, as used by ``python -m tavola``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
