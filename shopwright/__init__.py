"""PySpark order marts, incremental event loads, history tracking and data quality checks for online retail."""

__version__ = "0.1.0"
