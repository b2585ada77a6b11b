"""Unit economics of paid advertising on Spark.

Combines daily exports of several ad platforms, projects each monthly
acquisition cohort through retention, revenue and cost assumptions, and
reports acquisition cost, lifetime value, payback month, return on ad spend,
a channel ranking and campaign-level profit and loss.
"""

__version__ = "0.1.0"
