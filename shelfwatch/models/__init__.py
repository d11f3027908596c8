"""Models trained with Spark ML or Spark SQL to complement the warehouse's rule-based logic."""
