"""mixmodel: a marketing-mix analytics engine on PySpark.

It cleans e-commerce order lines, joins them to monthly media spend, promoter
scores and a sale calendar, rolls them up into weekly panels per segment,
derives carry-over, lag and price features, and fits, selects and validates
linear, multiplicative, Koyck and distributed-lag revenue models.

Every operator takes and returns DataFrames keyed by any list of segment
columns, so one job scales both in rows and in segments.
"""

__all__ = ["config"]
