"""Sinks: staged intermediates, invoice CSV files, ledgered and period-replacing table loads."""
