"""DataFrame operators. Reviews are keyed by `doc_id`; other column names are configurable where useful."""
