"""Jobs that copy tables between the warehouse and relational databases."""
