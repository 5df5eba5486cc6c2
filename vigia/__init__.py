"""vigia: a Spark-native warehouse and analytics suite for geolocated incident reports.

Raw feeds (zone shapes, transit and police sites, two yearly incident layouts and school
paths) are validated, loaded into a small dimensional warehouse and analysed: density by
zone and year, peaks, monthly and hourly patterns, concentration around subway and police
stations and the safety of school paths. Every spatial predicate is written as native Spark
expressions over planar coordinates, so the work runs inside Catalyst and whole-stage codegen.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
