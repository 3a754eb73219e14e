"""DataFrame transformations: cleaning, profiling, reports, marts and measures.

Parameters are named after the pipeline stage they expect:

* ``raw``: events as loaded, with the date still a string;
* ``clean``: the output of :func:`~pinkslip.operators.cleaning.clean_for_analysis`;
* ``facts``: the rows of ``clean`` with a date and a headcount, from :func:`~pinkslip.operators.views.fact_view`;
* ``reported``: the output of :func:`~pinkslip.operators.cleaning.clean_for_reporting`, or the fact mart.
"""
