"""Analytics over object-storage access logs, built on Spark DataFrames.

Subpackages:

* :mod:`objlog.functions` - column expressions: header JSON members, request
  times, host and client normalisation;
* :mod:`objlog.sources` - hour-range scans of hourly exports and text dumps;
* :mod:`objlog.operators` - DataFrame-to-DataFrame steps: parsers, dump
  restore and export, speed reports, traffic and upload reports, log quality,
  sketches, graph components;
* :mod:`objlog.plans` - jobs that read a dataset folder and return a result;
* :mod:`objlog.streaming` - the same jobs kept up to date as log rows arrive.
"""
