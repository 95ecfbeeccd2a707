"""The sales, profile, news and deal jobs, composed from the operators."""
