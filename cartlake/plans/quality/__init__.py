"""Data quality checks that report issues in the raw feeds beyond those removed by cleaning."""
