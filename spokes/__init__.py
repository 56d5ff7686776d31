"""spokes: batch and streaming analytics for a bicycle shop's catalog and checkout data.

The library loads raw catalog CSV deliveries and checkout records, finds and handles
data-quality problems (reused and placeholder ids, conflicting costs, late and
corrected records), and answers price, margin, revenue and customer questions.
Every job is a Spark DataFrame plan built from built-in expressions, so Catalyst
prunes columns, pushes filters into the Parquet scans and plans partial
aggregation; Python runs only where a model or a stateful stream needs it.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
