"""Data quality checks: check definitions, the shop's check suite, and handling of failed rows."""
