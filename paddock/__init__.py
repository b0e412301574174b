"""paddock: a Spark-native racing data warehouse.

Racing feeds deliver one JSON programme per day and one JSON runner list per
race, each fetched several times.  paddock lands those deliveries into keyed
raw tables, flattens and types them, keeps clean race and runner tables, a
race-runner fact and its dimensions up to date, computes driver, trainer and
race-profile statistics, checks data quality between layers, and scores and
ranks each race's runners with a supplied tree-ensemble ranker.

Every step is a DataFrame -> DataFrame function; I/O happens only in
``paddock.plans`` (batch jobs) and ``paddock.streaming``.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]
