"""Running counts over arriving data, and exactly-once running word totals."""
