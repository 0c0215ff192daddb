"""DataFrame -> DataFrame steps from raw events to reports."""
