"""ticketlake: service-desk analytics on Spark.

Cleans raw ticket, user, department, asset and knowledge-base exports,
tags tickets from a keyword dictionary, derives resolution times and SLA
breaches, publishes a Parquet warehouse and answers reporting questions, all
as DataFrame plans that Catalyst optimises and the cluster executes.
"""

from ticketlake.config import Policy

__all__ = ["Policy"]
