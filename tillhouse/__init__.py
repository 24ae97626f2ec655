"""A bronze, silver and gold data lake for retail orders, built on PySpark."""
