"""Retail sales and subscriber churn analytics on Apache Spark."""
