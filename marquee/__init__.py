"""marquee: movie catalog and ratings feeds to conformed analytics tables on Spark.

Raw CSV feeds land as all-string bronze tables with file lineage, are cleaned
and typed into silver tables, and are conformed into one gold movies table
that reports and audits read.  Every step is a DataFrame plan; see
``marquee.jobs`` for the jobs over a folder of feed tables.
"""
