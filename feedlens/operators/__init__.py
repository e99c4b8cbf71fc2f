"""DataFrame operators: experiments, daily ETL, monitoring and reporting."""
