"""Spark pipeline that loads saved "recently played" radio pages into a warehouse and builds reports."""
