"""DataFrame -> DataFrame operators: marts, reports, checks and analyses."""
