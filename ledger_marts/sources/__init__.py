"""Where rows come from and go to: declared tables, the warehouse, CSV files and databases."""
