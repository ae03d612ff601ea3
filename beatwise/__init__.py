"""beatwise: a Spark-native warehouse and analytics library for police incident feeds.

The library cleans and deduplicates street-level incident and outcome extracts from
several forces, loads them into a dimensional warehouse (geography, calendar,
population and gridded weather), audits it, and computes efficiency, seasonality and
forecast marts.  Every operator is a DataFrame function built from Spark's own
expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
