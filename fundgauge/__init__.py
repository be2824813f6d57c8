"""Compare investment funds with inflation and a stock index, on Spark.

``fundgauge.api`` lists every report and job; ``python -m fundgauge`` runs them.
"""

__version__ = "0.1.0"
