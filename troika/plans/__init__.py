"""The jobs, as functions from input DataFrames to a result DataFrame.

* ``prices``: consumer price statistics and the price side of the reports.
* ``demographics``: user demography histograms and the ok_dem report.
* ``reports``: extreme cities, product_stat, ingest and the resumable report build.
* ``text``: word counts, top words, letter trigrams, key/value sums.
* ``shop``: the shop product and price list joins.
* ``quality``: validation of raw inputs with quarantined failures.
* ``catalog``: SQL over an external table declared on delimited files.
"""
