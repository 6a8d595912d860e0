"""mobiflow: Spark jobs over records of international student exchanges.

The package turns messy delivery files into one typed exchange table, sets
malformed rows aside with a reason, and answers reports on flows between
countries and institutions, destinations, age, gender, stay length, teaching
language, grants and peer groups.  Every job is a lazy DataFrame plan built
from Spark's own expressions; nothing is collected to the driver.

Layout
------
- ``schema``      column names and the typed table's schema
- ``session``     session builder and checkpoint-folder lookup
- ``sources``     readers for the raw tables and delivery files
- ``functions``   column expressions: typing, codes, stay resolution, rounding
- ``operators``   reusable DataFrame operators (filters, counts, shares, joins)
- ``plans``       ingest jobs, the standard reports and their breakdowns
- ``sinks``       report folders and ';' record export
- ``streaming``   Structured Streaming versions of ingest and running counts
- ``graph``       institution network rank and components
- ``ml``          grant regression, full-year classifier, recommender, clusters
"""

__version__ = "0.1.0"
