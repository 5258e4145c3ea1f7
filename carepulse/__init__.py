"""carepulse: member risk analytics on Spark.

Raw enrolment, healthcare-visit and payment feeds are cleaned into typed
Parquet datasets, checked, kept current with keyed incremental merges and
rolled up into per-member spending and utilisation metrics, a weighted risk
score and a risk tier. Every step is a DataFrame function on Spark's
built-in operators.
"""

__version__ = "0.1.0"
