"""Predictive models built on Spark ML."""
