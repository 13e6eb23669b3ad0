"""DataFrame operators: counting, ordering, profiling, cleaning and reshaping."""
