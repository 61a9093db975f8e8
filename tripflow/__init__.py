"""tripflow: a Spark-native lakehouse for metered taxi-trip records.

Raw monthly trip files (whose schemas drift from month to month) are loaded
into a Bronze table with lineage columns, cleaned and enriched into Silver,
and summarised into small Gold tables that answer one policy question: did
the central-district congestion fee that started on 2025-01-01 change trips?
Quality checks measure every stored layer and stop a refresh before bad data
reaches the published numbers.

Every job is a lazy DataFrame plan; only check metrics and row counts return
to the Spark driver.
"""

from tripflow.settings import Settings

__all__ = ["Settings"]
