"""jobsift: a Spark-native job-posting ETL and labour-market analytics library.

Raw API offer pages, job-board scrape files and stored web pages go in as
DataFrames; cleaned, classified and deduplicated offers, warehouse loads and
report tables come out. Every step is a lazy DataFrame transformation so that
Catalyst can prune, push down and pipeline the whole job.
"""

__version__ = "0.1.0"
