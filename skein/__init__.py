"""skein: batch and streaming analytics jobs written as Spark DataFrame plans.

The package holds five layers:

* ``sources``   readers and writers for delimited text, key/value text, tagged
                record files, warehouse folders and the raw input tables;
* ``functions`` column expressions (tokenizing, lexicon matching, id checks,
                vector arithmetic, seeded hashing) that stay inside the JVM;
* ``operators`` DataFrame-in, DataFrame-out building blocks: filters, joins,
                aggregates, ranking, basket co-occurrence, reply graphs and
                their connected components, route costing, logistic
                regression, naive Bayes and embedding search;
* ``plans``     whole jobs bound to the input tables, each a function of
                ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` Structured Streaming versions of the post ingest and counters.
"""

__version__ = "0.1.0"
