"""Jobs: each function takes ``(spark, folder)``, reads the raw tables in ``folder`` and
returns the lazy result DataFrame of one view, with the view's default parameters."""
