"""DataFrame operators of authorization, settlement, data quality and reporting."""
