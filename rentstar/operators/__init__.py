"""General DataFrame operators: they take column names and know nothing about
rentals.  The rental plans in ``rentstar.plans`` compose them."""
