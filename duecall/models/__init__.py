"""Machine learning jobs for call targeting, timing and volume.

Models are fitted by Spark over all rows and stored as small parameter tables. Scoring uses plain
column expressions.
"""
