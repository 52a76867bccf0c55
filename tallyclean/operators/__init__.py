"""DataFrame operators: defect injection, quality profiling, cleaning, validation, reports."""
