"""End-to-end jobs and the reports built on them.

Functions named ``*_job`` take ``(spark, source_dir)`` plus keyword
parameters, read the raw tables below ``source_dir`` and return a lazy
DataFrame. The other public functions take DataFrames, so they compose and
can run over any source.
"""
