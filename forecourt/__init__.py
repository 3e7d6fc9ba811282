"""forecourt: monthly fuel-retail ETL and reporting on Apache Spark.

Monthly drops of customers, fuel transactions, trailers, shop products and
orders are cleaned, promoted to a production layer, modelled as a star
schema with exact decimal costs, and summarised by report views and
dashboard queries.  Every stage is a DataFrame transformation, so a single
plan can process one month or every month at once; each month (its
"scope") only ever meets rows of its own month.
"""

from forecourt.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
